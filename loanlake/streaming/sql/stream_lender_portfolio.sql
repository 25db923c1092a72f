SELECT * FROM lender_portfolio_summary
