"""Per-file log health checks. Each runs in a single pass with a small shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.functions.matching import match_failure_causes, contains_any
from docferry.logs.lines import ERROR_LIMIT, is_error

# A load with fewer completed insert partitions than this is making little progress.
LOW_COMPLETION_THRESHOLD = 5
EXCERPT_LINES = 5


def diagnose(lines: DataFrame) -> DataFrame:
    """Return error counts by cause, completions by mode, last throughput and a verdict per file."""
    text = F.col("line_text")
    flags = {
        "error_lines": is_error(text),
        **{
            f"{cause}_errors": matched
            for cause, matched in match_failure_causes(text).items()
        },
        "insert_completions": text.contains("completed (INSERT mode)"),
        "copy_completions": text.contains("completed (COPY mode)"),
    }
    # A string in the aggregation buffer forces a sort-based aggregate. Grouping by the rare
    # throughput lines first leaves only a few rows to sort.
    throughput = F.when(contains_any(text, ("throughput", "rows/sec")), text)
    partial_counts = lines.groupBy("log_file", throughput.alias("throughput")).agg(
        *_counts(flags), *alias_columns(line_no="max(line_no)")
    )
    last_throughput = (
        "max_by(throughput, line_no) FILTER (WHERE throughput IS NOT NULL)"
    )
    verdict = f"""
        CASE WHEN insert_completions + copy_completions = 0 THEN 'none_completed'
        WHEN insert_completions < {LOW_COMPLETION_THRESHOLD} THEN 'few_completed'
        WHEN error_lines > {ERROR_LIMIT} THEN 'many_errors' ELSE 'low_throughput' END"""
    return (
        partial_counts.groupBy("log_file")
        .agg(
            *alias_columns(
                **{name: f"sum({name})" for name in flags},
                throughput_line=last_throughput,
            )
        )
        .withColumn("verdict", F.expr(verdict))
    )


def verbosity(lines: DataFrame) -> DataFrame:
    """Count lines per file that mention a log level, a count query, codegen or generated code."""
    text = F.col("line_text")
    flags = {
        **{
            f"{level}_lines": contains_any(text, level)
            for level in ("debug", "info", "warn", "error")
        },
        "count_query_lines": contains_any(text, "select count(*)"),
        "codegen_lines": contains_any(text, ("CodeGenerator", "Code generated")),
        "generated_code_lines": contains_any(
            text,
            "SpecificUnsafeProjection",
            ("class", "extends", "UnsafeProjection"),
            ("public", "apply", "InternalRow"),
        ),
    }
    return lines.groupBy("log_file").agg(
        *alias_columns(total_lines="count(*)"), *_counts(flags)
    )


def excerpts(lines: DataFrame, size: int = EXCERPT_LINES) -> DataFrame:
    """Return each file's first ``size`` errors and last ``size`` completions, numbered in line order.

    Spark applies the limit within each task before the shuffle, so a large file causes no skew.
    """
    text = F.col("line_text")
    is_completion = contains_any(text, ("completed", "mode"), ignore_case=False)
    kinds = F.array(
        F.when(is_error(text), "error"), F.when(is_completion, "completion")
    )
    window = Window.partitionBy("log_file", "kind")
    sort_key = F.expr("IF(kind = 'error', line_no, ~line_no)")
    return (
        lines.withColumn("kind", F.explode(kinds))
        .filter("kind IS NOT NULL")
        .withColumn("place", F.row_number().over(window.orderBy(sort_key)))
        .filter(f"place <= {size}")
        .withColumn("excerpt_no", F.row_number().over(window.orderBy("line_no")))
        .select("log_file", "kind", "excerpt_no", "line_no", "line_text")
    )


def _counts(flags: dict[str, Column]) -> list[Column]:
    return [F.count_if(flag).alias(name) for name, flag in flags.items()]
