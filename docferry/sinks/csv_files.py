"""Write CSV files for bulk loading with a database's ``COPY ... FROM`` command."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from docferry.functions.columns import column, quoted
from docferry.functions.csv import CsvDialect
from docferry.functions.rendering import render

RECORDS_PER_FILE = 50_000

_PLAIN_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def csv_records(
    df: DataFrame, dialect: CsvDialect = CsvDialect(), keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row as a CSV record in ``csv_line``, passing through the ``keep`` columns."""
    passthrough_cols = [quoted(name) for name in keep]
    text_cols, csv_fields = {}, []
    for index, field in enumerate(df.schema):
        text = render(column(field.name), field.dataType)
        if dialect.quotes_only_text and isinstance(field.dataType, _PLAIN_TYPES):
            csv_fields.append(F.coalesce(text, F.lit(dialect.null_marker)))
        else:
            text_cols[f"_text_{index}"] = text
            csv_fields.append(dialect.encode_field(F.col(f"_text_{index}")))
    record = F.concat_ws(dialect.delimiter, *csv_fields)
    return df.withColumns(text_cols).select(*passthrough_cols, record.alias("csv_line"))


def write_records(
    records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``csv_line`` to a new directory of UTF-8 files with LF line endings."""
    writer = records.select("csv_line").write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, lineSep="\n")
