"""Detect and redact credentials using only built-in DataFrame functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import columns_except
from tallyhouse.llm.trigram_index import (
    get_block_id,
    find_candidate_blocks,
    is_member,
    build_trigram_index,
    build_trigram_query,
)
from tallyhouse.sources.scratch import materialize

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as the leftmost non-overlapping matches of a Java regex.

    `pattern` must not match the empty string. `group` is the capture group containing the secret
    (e.g. the value of an assignment) and must extend to the end of the match. A match is dropped
    if that group has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Rules for other credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of every secret in the text.

    Offsets are zero-based code point positions, and `end` is exclusive. Secrets are sorted by
    start, then by rule order; secrets of different kinds may overlap. With `whole_matches`, `start`
    refers to the full match instead of the capture group, so an assignment's span includes its key.

    Each rule runs only on the candidates its trigram query finds in `index`, which is built for
    this scan if omitted. Rules with no required trigrams run on all rows, and all rules run on rows
    with a null id. Null texts have no secrets. Duplicate rows and other columns are preserved,
    except that an existing `secrets` column is overwritten.
    """
    indexed_rules = [rule for rule in rules if build_trigram_query(rule.pattern)]
    other_columns = F.struct(columns_except(docs, "secrets", "text")).alias("rest")
    df = docs.select("doc_id", "text", other_columns)
    if indexed_rules:
        queries = [build_trigram_query(rule.pattern) for rule in indexed_rules]
        blocks = find_candidate_blocks(
            build_trigram_index(docs) if index is None else index, queries
        )
        df = df.join(
            materialize(blocks), get_block_id("doc_id") == F.col("block"), "left"
        )

    rule_spans = []
    for rank, rule in enumerate(rules):
        has_match = F.col("text").rlike(rule.pattern)
        if rule in indexed_rules:
            is_candidate = is_member(
                "doc_id", F.col("candidates")[indexed_rules.index(rule)]
            )
            has_match = F.when(is_candidate | F.isnull("doc_id"), has_match)
        rule_spans.append(
            F.when(has_match, _find_secret_spans(rule, rank, whole_matches)).otherwise(
                F.array()
            )
        )
    secrets = F.transform(
        F.sort_array(F.concat(*rule_spans)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return df.select("rest.*", "text", secrets.alias("secrets")).select(
        *columns_except(docs, "secrets"), "secrets"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Run `find_secrets` and replace each secret in `text`, leaving all other text unchanged."""
    secret_positions = F.flatten(
        F.transform("secrets", lambda span: F.sequence(span.start, span.end - 1))
    )
    unredacted_positions = F.array_except(
        F.sequence(F.lit(0), F.length("text") - 1), secret_positions
    )

    def build_segment(pos, text):
        return F.struct(pos.alias("place"), text.alias("text"))

    def redact(characters):
        unredacted = F.transform(
            unredacted_positions, lambda pos: build_segment(pos, characters[pos])
        )
        placeholders = F.transform(
            "secrets", lambda span: build_segment(span.start, F.lit(placeholder))
        )
        return F.array_join(
            F.sort_array(F.concat(unredacted, F.array_distinct(placeholders)))["text"],
            "",
        )

    # Wrap the split in a single-element array so it is evaluated once, not at every reference.
    redacted = F.transform(F.array(F.split("text", "")), redact)[0]
    return find_secrets(docs, rules).withColumn(
        "text", F.when(F.size("secrets") > 0, redacted).otherwise(F.col("text"))
    )


def _find_secret_spans(rule: SecretRule, rank: int, whole_matches: bool) -> Column:
    """Return the spans of a rule's secrets, computed in time linear in the text length.

    Spark returns regex matches and the gaps between them, but not their offsets. To recover them,
    expand both into one flag per character, set where a match ends, and take the set positions.
    """
    matches, values = (
        F.regexp_extract_all("text", F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )

    def build_end_flags(gap, match):
        unset = F.array_repeat(F.lit(False), F.length(gap) + F.length(match) - 1)
        return F.concat(unset, F.lit([True]))

    end_flags = F.flatten(
        F.array_compact(
            F.zip_with(F.split("text", rule.pattern), matches, build_end_flags)
        )
    )
    ends = F.array_compact(
        F.transform(end_flags, lambda is_end, pos: F.when(is_end, pos + 1))
    )

    def build_span(end, matched_text):
        start = end - F.length(matched_text)
        kind = F.lit(rule.kind)
        return F.struct(
            start.alias("start"), F.lit(rank), kind.alias("kind"), end.alias("end")
        )

    def apply_min_length(span, value):
        return F.when(F.length(value) >= rule.min_length, span)

    spans = F.zip_with(ends, matches if whole_matches else values, build_span)
    return F.array_compact(F.zip_with(spans, values, apply_min_length))
