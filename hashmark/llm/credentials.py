"""Credential detection that uses owner counts to distinguish live secrets from copied examples.

A value shared by many owners is assumed to come from documentation or a template. A random-looking value with a single
owner is probably real, however many of their repositories contain it. Only built-in SQL functions are used.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.llm.documents import (
    join_document_results,
    document_key,
    unpack_rows,
    text_or_empty,
    working_tables,
)
from hashmark.scratch import materialize


class SecretPattern(NamedTuple):
    """A regex whose capture group ``value_group`` is a candidate secret if it has ``min_length`` or more characters."""

    name: str
    pattern: str
    value_group: int
    min_length: int


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Always reported: assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, 2, 6),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Too noisy to report unless classified as live: passwords in URLs, and long mixed-case tokens containing digits.
LOOSE_SECRET_PATTERNS = (
    SecretPattern("login", r"://[^\s:/@]++:([^\s/@]++)@", 1, 6),
    SecretPattern(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*?\d)(?=[\w+-]*?[a-z])(?=[\w+-]*?[A-Z])[\w+-]++",
        0,
        20,
    ),
)
SECRET_PATTERNS = BASE_SECRET_PATTERNS + LOOSE_SECRET_PATTERNS

# Substrings commonly found in placeholder values.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|password|your|test|fake|xxxx|123456"
_ALPHABET = string.ascii_letters + string.digits
_MIN_DISTINCT_CHARACTERS = 6


def _extract_pattern_matches(rank: int, rule: SecretPattern) -> Column:
    """Extract all matches of ``rule`` in order, each with the number of characters since the previous match."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def build_match_struct(gap: Column, match: Column) -> Column:
        value = F.regexp_extract(match, rule.pattern, rule.value_group)
        return F.struct(
            F.lit(rank).alias("rank"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            F.when(F.length(value) >= rule.min_length, value).alias("value"),
        )

    matches = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, pattern, 0),
        build_match_struct,
    )
    return F.when(F.regexp_like(text, pattern), matches).otherwise(F.array())


def _is_likely_secret(value: Column) -> Column:
    unused_chars = F.call_function("translate", F.lit(_ALPHABET), value, F.lit(""))
    has_diverse_chars = (
        len(_ALPHABET) - F.length(unused_chars) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & has_diverse_chars
    )


def _find_secret_candidates(
    docs: DataFrame, repository: Column, owner: Column
) -> DataFrame:
    """Return one row per match. Values are output only as hashes; the hash is null if the value is too short."""
    ownership_cols = (
        F.coalesce(column.cast("string"), F.lit("")) for column in (repository, owner)
    )
    texts = docs.select(document_key(), text_or_empty(), *ownership_cols).toDF(
        "doc", "text", "repository", "owner"
    )
    exploded = F.posexplode(
        F.concat(
            *(
                _extract_pattern_matches(rank, rule)
                for rank, rule in enumerate(SECRET_PATTERNS)
            )
        )
    )
    matches = texts.select(
        "doc", "repository", "owner", exploded.alias("place", "piece")
    ).select("*", "piece.*")
    derived_cols = {
        "value_hash": F.unhex(F.sha2("value", 256)),
        "looks_live": _is_likely_secret(F.col("value")),
    }
    return (
        matches.filter(F.col("length").isNotNull())
        .withColumns(derived_cols)
        .drop("piece", "value")
    )


def with_secrets(
    docs: DataFrame, repository: Column, owner: Column, max_owners: int = 2
) -> DataFrame:
    """Add ``secrets``, an array of (start, end, kind, verdict, n_repositories, n_owners) sorted by start, then pattern.

    Spans cover whole matches, which are leftmost and non-overlapping within a kind. Offsets are in code points and
    end-exclusive. The verdict is ``example`` if the value has more than ``max_owners`` owners across the corpus,
    otherwise ``live`` if it looks random and ``placeholder`` if not. Loose pattern matches are reported only if live.

    All null repositories count as one, as do all null owners. Duplicate documents do not inflate the owner count.
    """
    with working_tables(docs.sparkSession) as store:
        matches = store(_find_secret_candidates(docs, repository, owner))
        value_sources = (
            matches.select("value_hash", "owner", "repository").dropna().distinct()
        )
        repos_per_owner = value_sources.groupBy("value_hash", "owner").count()
        ownership_counts = repos_per_owner.groupBy("value_hash").agg(
            F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
        )

        end = F.sum(F.col("gap") + F.col("length")).over(
            Window.partitionBy("doc", "rank").orderBy("place")
        )
        matches_with_end = (
            matches.drop("repository", "owner").distinct().withColumn("end", end)
        )
        verdict = F.when(F.col("n_owners") > max_owners, "example").when(
            F.col("looks_live"), "live"
        )
        spans = matches_with_end.join(
            store(ownership_counts), "value_hash"
        ).withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "kind": F.lit([rule.name for rule in SECRET_PATTERNS])[F.col("rank")],
                "verdict": verdict.otherwise("placeholder"),
            }
        )
        findings = spans.filter(
            (F.col("rank") < len(BASE_SECRET_PATTERNS)) | (F.col("verdict") == "live")
        )
        secret = F.struct(
            "start", "end", "kind", "verdict", "n_repositories", "n_owners"
        ).alias("secret")
        sorted_secrets = F.sort_array(
            F.collect_list(F.struct("start", "rank", secret))
        )["secret"]
        secrets = materialize(
            findings.groupBy("doc").agg(sorted_secrets.alias("secrets"))
        )
    return unpack_rows(
        join_document_results(docs, secrets),
        {"secrets": F.coalesce("secrets", F.array())},
    )
