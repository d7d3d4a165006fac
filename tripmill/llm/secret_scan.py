"""Detect credentials and distinguish live secrets from copied examples, using only DataFrame operations.

Regex rules generate candidates. Each candidate's value is hashed, and the distinct repositories and
owners of each hash are counted across the corpus. A value shared by many owners is treated as a
documentation example. A random-looking value with few owners is probably live. Only hashes and
offsets are shuffled or stored, never the raw values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.columns import let, qualified_columns, row_key, text_or_empty
from tripmill.operators.sizing import broadcast_if_small, prepare_for_skew_join
from tripmill.scratch import checkpoint_to_parquet


@dataclass(frozen=True)
class Rule:
    """Detects leftmost non-overlapping matches of ``pattern`` whose value has at least ``min_length`` characters.

    The value is capture group ``group``, which must end where the match ends. If ``certain`` is set,
    every such match is reported; otherwise only matches classified as live are reported.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    certain: bool = True


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNMENT_PATTERN, 8, group=2),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
# A long Base64-like token with digits and mixed case. Many are harmless, so owner counts decide which to report.
OPAQUE_TOKEN = Rule(
    "opaque",
    r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]+={0,2}",
    20,
    certain=False,
)

# Common placeholders used instead of real credentials.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|password|your[_-]|xxxx"
)
MIN_DISTINCT_CHARACTERS = 6

LIVE_MARKER = "<SECRET>"
OTHER_MARKER = "<EXAMPLE>"


@dataclass(frozen=True)
class SecretScanner:
    """Scans for secrets, using the ``repository`` and ``owner`` columns to identify each document's origin.

    Repositories are keyed by owner and name, with null treated as a regular value. A value shared
    by at least ``example_owners`` owners is classified as ``example``. Remaining values are
    ``live`` if they look random and ``placeholder`` otherwise.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    rules: Sequence[Rule] = (*BASE_RULES, OPAQUE_TOKEN)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``findings`` array, sorted by start and rule, or empty if there are none.

        Each finding has ``kind``, ``start``, ``value_start`` and ``end`` (zero-based code point offsets, end
        exclusive), ``value_hash``, the value's ``repositories`` and ``owners`` counts, and ``verdict``.
        """
        fields = (
            "start",
            "rule",
            "kind",
            "value_start",
            "end",
            "value_hash",
            "repositories",
            "owners",
            "verdict",
        )
        findings_by_doc = (
            self._findings(docs)
            .groupBy("key")
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("found"))
        )
        joined = docs.select("doc_id", row_key(docs).alias("key")).join(
            broadcast_if_small(checkpoint_to_parquet(findings_by_doc)), "key", "left"
        )
        return joined.select("doc_id", F.coalesce("found", F.array()).alias("findings"))

    def redact(
        self,
        docs: DataFrame,
        derived_columns: Mapping[str, Callable[[Column], Column]] | None = None,
    ) -> DataFrame:
        """Replace the value of every finding with a redaction marker. Rows without findings are unchanged.

        Overlapping values share one marker: ``<SECRET>`` if any is live, and ``<EXAMPLE>`` otherwise.
        ``derived_columns`` maps columns derived from the text, such as its length, to functions that recompute them.
        """
        spans = broadcast_if_small(
            checkpoint_to_parquet(_redaction_spans(self._findings(docs)))
        )
        redacted = _redact_spans(docs["text"], spans["cuts"])
        updates = {"text": redacted} | {
            name: derive(redacted) for name, derive in (derived_columns or {}).items()
        }
        columns = [
            (
                F.when(spans["cuts"].isNull(), column)
                .otherwise(updates[name])
                .alias(name)
                if name in updates
                else column
            )
            for name, column in qualified_columns(docs).items()
        ]
        return docs.join(spans, row_key(docs) == spans["key"], "left").select(*columns)

    def _findings(self, docs: DataFrame) -> DataFrame:
        """Return one row per reported match in each distinct document."""
        matches = checkpoint_to_parquet(self._matches(docs))
        value_repos = (
            matches.filter("long_enough")
            .select("value_hash", "owner", "repository")
            .distinct()
        )
        ownership_counts = (
            value_repos.groupBy("value_hash", "owner")
            .count()
            .groupBy("value_hash")
            .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
        )
        cumulative_window = (
            Window.partitionBy("key", "rule")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        matches_with_offsets = (
            matches.drop("owner", "repository")
            .distinct()
            .withColumns(
                {
                    "end": F.sum("advance").over(cumulative_window),
                    "end_byte": F.sum("advance_bytes").over(cumulative_window),
                }
            )
            .filter("long_enough")
        )
        verdict = (
            F.when(F.col("owners") >= self.example_owners, "example")
            .when(F.col("looks_random"), "live")
            .otherwise("placeholder")
        )
        return (
            matches_with_offsets.join(
                prepare_for_skew_join(ownership_counts), "value_hash"
            )
            .withColumns(
                {
                    "start": F.col("end") - F.col("length"),
                    "value_start": F.col("end") - F.col("value_length"),
                }
            )
            .withColumn("verdict", verdict)
            .filter(F.col("certain") | (F.col("verdict") == "live"))
        )

    def _matches(self, docs: DataFrame) -> DataFrame:
        """Return all matches of all rules, each with its end offset relative to the end of the rule's previous match."""
        text = text_or_empty(docs["text"])
        return docs.select(
            row_key(docs).alias("key"),
            docs[self.owner].alias("owner"),
            docs[self.repository].alias("repository"),
            F.inline(
                F.concat(
                    *(
                        _rule_matches(text, rule, index)
                        for index, rule in enumerate(self.rules)
                    )
                )
            ),
        )


def _rule_matches(text: Column, rule: Rule, rule_index: int) -> Column:
    def build_match_struct(match: Column, gap: Column, match_index: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.certain).alias("certain"),
            match_index.alias("number"),
            (F.length(gap) + F.length(match)).alias("advance"),
            (F.octet_length(gap) + F.octet_length(match)).alias("advance_bytes"),
            F.length(match).alias("length"),
            F.length(value).alias("value_length"),
            F.octet_length(value).alias("value_bytes"),
            (F.length(value) >= rule.min_length).alias("long_enough"),
            F.sha2(value, 256).alias("value_hash"),
            _looks_random(value).alias("looks_random"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps_expr = F.when(F.size(matches) > 0, F.split(text, rule.pattern))
        return let(
            gaps_expr,
            lambda gaps: F.transform(
                matches, lambda match, i: build_match_struct(match, gaps[i], i)
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_match_array)


def _looks_random(value: Column) -> Column:
    enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        enough_distinct_chars
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & ~value.rlike(r"^[A-Z]?[a-z_.-]+$")
    )


def _redaction_spans(findings: DataFrame) -> DataFrame:
    """Return the merged byte spans to redact per document, each with the end offset of the previous span."""
    value_spans = findings.select(
        "key",
        (F.col("end_byte") - F.col("value_bytes")).alias("first"),
        "end_byte",
        "verdict",
    )
    doc_window = Window.partitionBy("key").orderBy("first", "end_byte")
    prev_max_end = F.coalesce(
        F.max("end_byte").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    merged = (
        value_spans.withColumn("reached", prev_max_end)
        .withColumn(
            "cut", F.count_if(F.col("first") >= F.col("reached")).over(doc_window)
        )
        .groupBy("key", "cut")
        .agg(
            F.min("reached").alias("kept_from"),
            F.min("first").alias("first"),
            F.max("end_byte").alias("end"),
            F.when(F.bool_or(F.col("verdict") == "live"), LIVE_MARKER)
            .otherwise(OTHER_MARKER)
            .alias("marker"),
        )
    )
    return merged.groupBy("key").agg(
        F.sort_array(
            F.collect_list(F.struct("first", "end", "kept_from", "marker"))
        ).alias("cuts")
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with their markers. Byte offsets resolve in constant time; character offsets would need a scan."""

    def build_redacted_text(text_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return F.substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        segments = F.transform(
            spans,
            lambda span: F.concat(
                decode_slice(span["kept_from"], span["first"]), span["marker"]
            ),
        )
        return F.concat(
            F.array_join(segments, ""),
            decode_slice(F.element_at(spans, -1)["end"], F.length(text_bytes)),
        )

    return let(text.cast("binary"), build_redacted_text)
