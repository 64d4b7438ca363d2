"""Round-robin assignment of load buckets to the hosts of a distributed database."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Hosts:
    """Host names in round-robin order."""

    names: tuple[str, ...]

    def __post_init__(self):
        if not self.names:
            raise ValueError("At least one database host is needed")

    @classmethod
    def parse(cls, text: str) -> "Hosts":
        """Parse a comma-separated list of host names."""
        return cls(tuple(name.strip() for name in text.split(",") if name.strip()))

    def of(self, bucket: int) -> str:
        """Return the host assigned to a bucket."""
        return self.names[bucket % len(self.names)]

    def column(self, bucket: Column) -> Column:
        """Return the column expression equivalent of :meth:`of`."""
        return F.get(F.lit(list(self.names)), bucket % len(self.names))
