"""A loan book that reuses the latest record versions written by compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanlake.sources import schemas
from loanlake.sources.live_book import LiveBook


class CompactedBook(LiveBook):
    """The live book as of the lake's last compaction, for reports that need no version history."""

    def table(self, name: str) -> DataFrame:
        if name in schemas.BRONZE_TABLES:
            return self.lake.compacted(name).read_existing()
        return super().table(name)

    def current(self, name: str) -> DataFrame:
        return self.table(name)
