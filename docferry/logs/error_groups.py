"""Group recurring errors across log files by message template and root cause.

An error is identified by its headline and the root cause at the end of its stack trace. Both are
normalized in two steps. First, known variable parts such as numbers and hosts are masked. Then
token positions with many distinct values among messages with the same signature are masked, which
covers values such as table and column names. Both steps aggregate over distinct messages, avoiding
pairwise comparisons and the need to assemble full records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.columns import first_matching_label, alias_columns
from docferry.functions.matching import extract_group, match_failure_causes
from docferry.logs.lines import is_error, parse_log_timestamp
from docferry.logs.records import with_header_length, with_record_start
from docferry.operators.joins import skew_safe_join
from docferry.storage import materialize

# A token position with at least this many distinct values is treated as a variable.
MIN_VARIANTS = 4

# (pattern, replacement) pairs for the variable parts of a message, applied in order.
_MASKS = (
    (r"\A(?:Error executing partition \d+|[\w$.]+(?:Exception|Error)): (?=\S)", ""),
    (r"""(?<!\w)(?:'[^']*+'|"[^"]*+")""", "<text>"),
    (r"(?<![\w.-])(?:[a-z\d-]++\.){2,}+[a-z\d-]++(?![\w-])", "<host>"),
    (r"(?<==)[^\s,)<]++", "<value>"),
    (r"(?<![\w-])(?=[a-f-]*+\d)[\da-f-]{8,}+(?![\w-])", "<n>"),
    (r"\b\d++(?:\.\d++)?", "<n>"),
    (r"\s++", " "),
)
# Matches an exception line in a stack trace. Groups: exception class, message.
_EXCEPTION_PATTERN = r"(?s)\A(?:Caused by: |(?=[\w$.]+(?:Exception|Error)\b))([\w$.]++)(?::\s*+(.*)|\s*+\z)"


def to_message_template(message: Column) -> Column:
    """Strip a message's error prefix and mask quoted strings, hosts, values, ids and numbers."""
    for pattern, mask in _MASKS:
        message = F.regexp_replace(message, pattern, mask)
    return F.trim(message)


def error_groups(lines: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Return one row per error group in the logs.

    Errors are ERROR records, warnings that mention an error, and any record with a stack trace.
    They are grouped by headline ``template`` and ``root_cause``, which is null if the traces only
    repeat the headline. Each row also has the ``known_cause`` matched by the predefined rules
    ('other' if none match), the exception classes, occurrence and file counts, and the first and
    last timestamps.
    """
    variants = materialize(
        _count_error_variants(_extract_errors(lines)), "error-variants"
    )
    messages = variants.selectExpr(
        "explode(array(template, root_message)) AS text"
    ).dropna()
    templates = materialize(
        _mask_variable_tokens(messages.distinct(), min_variants), "error-templates"
    )
    for name in ("template", "root_message"):
        variants = skew_safe_join(
            variants, templates.toDF(name, "general"), [name], "left"
        )
        variants = variants.withColumn(name, F.col("general")).drop("general")
    root_cause = "nullif(concat_ws(': ', root_class, nullif(root_message, '')), '')"
    groups = variants.groupBy("template", *alias_columns(root_cause=root_cause)).agg(
        *alias_columns(
            known_cause="nvl(min(known_cause), 'other')",
            exception="min(exception)",
            root_exception="min(root_exception)",
            occurrences="sum(occurrences)",
            with_trace="sum(with_trace)",
            log_files="count(DISTINCT log_file)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
            example="min(example)",
        )
    )
    group_id = "left(md5(concat_ws('\\n', template, root_cause)), 16)"
    return groups.select(*alias_columns(group_id=group_id), "*")


def _extract_errors(lines: DataFrame) -> DataFrame:
    """Return one row per error by aggregating the fields extracted from each of its lines."""
    text = F.col("line_text")
    is_header = F.col("header_length") > 0
    level = F.when(is_header, F.split_part(text, F.lit(" "), F.lit(3)))
    message = F.expr("substr(line_text, header_length + 1)")
    is_error_header = (level == "ERROR") | ((level == "WARN") & is_error(message))
    error_columns = alias_columns(
        logged_at=F.when(is_header, parse_log_timestamp(text)),
        headline=F.when(is_error_header, message),
        thrown=F.when(text.rlike(_EXCEPTION_PATTERN), F.struct("line_no", "line_text")),
        known_cause=first_matching_label(match_failure_causes(message)),
    )
    parsed = with_header_length(lines).select(
        "log_file", "line_no", "header_length", *error_columns
    )
    has_error_info = "coalesce(headline, thrown.line_text, known_cause) IS NOT NULL"
    records = (
        with_record_start(
            materialize(parsed, "line-facts").filter(
                f"header_length > 0 OR {has_error_info}"
            )
        )
        .filter(has_error_info)
        .groupBy("log_file", "start")
        .agg(
            *alias_columns(
                logged_at="max(logged_at)",
                # A trace missing its header joins the previous record; fall back to its exception line.
                headline="coalesce(max(headline), min(thrown).line_text)",
                outermost="min(thrown).line_text",
                innermost="max(thrown).line_text",
                known_cause="min(known_cause)",
            )
        )
    )
    return records.filter("headline IS NOT NULL")


def _count_error_variants(errors: DataFrame) -> DataFrame:
    """Count errors by file, masked headline and masked root cause."""
    innermost = F.col("innermost")
    masked = errors.withColumns(
        {
            "template": to_message_template(F.col("headline")),
            "root_message": to_message_template(
                F.regexp_extract(innermost, _EXCEPTION_PATTERN, 2)
            ),
            "root_exception": extract_group(innermost, _EXCEPTION_PATTERN),
        }
    )
    has_distinct_cause = "root_message != template AND innermost != headline"
    cause_columns = alias_columns(
        root_class=f"IF({has_distinct_cause}, root_exception, NULL)",
        root_message=f"IF({has_distinct_cause}, root_message, NULL)",
    )
    return masked.groupBy("log_file", "template", *cause_columns).agg(
        *alias_columns(
            known_cause="min(known_cause)",
            exception=F.min(extract_group(F.col("outermost"), _EXCEPTION_PATTERN)),
            root_exception="min(root_exception)",
            occurrences="count(*)",
            with_trace="count(outermost)",
            first_seen="min(logged_at)",
            last_seen="max(logged_at)",
            example="min(headline)",
        )
    )


def _mask_variable_tokens(messages: DataFrame, min_variants: int) -> DataFrame:
    """Return each message paired with a template in which its variable tokens are masked.

    Token frequencies are counted by position among messages with the same token count. A message's
    signature (``form``) hashes the tokens whose frequency exceeds half its median token frequency.
    A position is variable if it has at least ``min_variants`` distinct tokens within a signature.
    """
    tokens = messages.selectExpr(
        "md5(text) AS id", "split(text, ' ') AS words"
    ).selectExpr("id", "size(words) AS length", "posexplode(words) AS (place, word)")
    token_key = ["length", "place", "word"]
    message_window = Window.partitionBy("id")
    frequent_token_hash = F.when(
        2 * F.col("count") > F.col("median"), F.xxhash64(*token_key)
    )
    tokens_with_signature = materialize(
        skew_safe_join(tokens, tokens.groupBy(*token_key).count(), token_key)
        .withColumn("median", F.median("count").over(message_window))
        .withColumn("form", F.bit_xor(frequent_token_hash).over(message_window)),
        "error-words",
    )
    cardinalities = tokens_with_signature.groupBy("form", "place").agg(
        *alias_columns(variants="count(DISTINCT word)")
    )
    token_struct = (
        f"struct(place, word, IF(variants < {min_variants}, word, '<*>') AS general)"
    )
    return (
        skew_safe_join(tokens_with_signature, cardinalities, ["form", "place"])
        .groupBy("id")
        .agg(*alias_columns(words=f"sort_array(collect_list({token_struct}))"))
        .selectExpr(
            "array_join(words.word, ' ') AS text", "array_join(words.general, ' ')"
        )
    )
