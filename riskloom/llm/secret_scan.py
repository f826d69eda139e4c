"""Detect and mask credentials with a trigram inverted index, using only Spark built-in functions.

Each rule's pattern is compiled to a Boolean trigram query. For each trigram and block of 64 ids, the index stores a
bitmap of the documents that contain it, so postings are intersected with bitwise operations. A pattern then runs only
on the candidate documents that match its query; a pattern without required trigrams falls back to a full scan.
"""

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from riskloom.functions import sql
from riskloom.llm.corpus import with_join_hint
from riskloom.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Leftmost matches are reported if ``group`` has at least ``min_length`` characters.

    The pattern uses Java regex syntax and must not match the empty string. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @cached_property
    def query(self) -> Query:
        """The trigram query that a text must satisfy for the pattern to match."""
        return build_trigram_query(self.pattern)


# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented token and key formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES
MASK = "[SECRET]"

_FINDINGS_TYPE = "array<struct<start:long,rule:int,end:long,kind:string>>"
_BLOCK_BITS = 6
_CHUNK_LENGTH = 1024


def build_trigram_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build postings: ``trigram``, ``block`` and a ``members`` bitmap of the block's documents with that trigram.

    Without a ``vocabulary`` all trigrams are indexed, so the stored table can be reused for any set of rules.
    """
    # Split texts into overlapping chunks first, so that no row holds an offset for every byte of a long text.
    lowercased = docs.select(
        *_bitmap_position(col("doc_id")), lower("text").cast("binary").alias("bytes")
    )
    chunks = _explode_windows(lowercased, _CHUNK_LENGTH + 2, _CHUNK_LENGTH)
    trigrams = _explode_windows(chunks, 3, 1).select(
        "block", "bit", col("bytes").cast("string").alias("trigram")
    )
    if vocabulary is not None:
        trigrams = trigrams.where(col("trigram").isin(sorted(vocabulary)))
    postings = trigrams.groupBy("trigram", "block").agg(bit_or("bit").alias("members"))
    return postings.withColumn("trigram", col("trigram").cast("binary"))


def find_candidates(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``block`` and ``admitted``: one bitmap per rule of the documents that satisfy its trigram query.

    Rules that cannot use the index get an empty bitmap, and blocks without candidates are omitted.
    """
    rule_postings = index.select("block", "members", col("trigram").cast("string"))
    rule_postings = rule_postings.where(
        col("trigram").isin(sorted(_rule_trigrams(rules)))
    )
    postings_map = map_from_entries(collect_list(struct("trigram", "members")))
    blocks = rule_postings.groupBy("block").agg(postings_map.alias("postings"))
    bitmaps = [
        "0L" if rule.query == MATCH_ALL else _query_to_bitmap_sql(rule.query)
        for rule in rules
    ]
    candidates = blocks.selectExpr("block", f"{sql.array(bitmaps, 'long')} AS admitted")
    return candidates.where("exists(admitted, bitmap -> bitmap != 0)")


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``findings``, each with its ``kind``, ``start`` and exclusive ``end`` in code points.

    Findings are sorted by start, then by ``rule``, the rule's index. Findings from different rules may overlap.
    Each input row produces one output row, even if it is a duplicate or has a null id. Null or empty texts have no
    findings. Texts are never truncated, other columns are not read, and empty input produces no rows.

    ``index`` may be a stored ``build_trigram_index`` result for these documents; by default one is built for the rules.
    """
    return _with_findings(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "findings"
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each group of overlapping findings in ``text`` with one ``mask``, preserving all rows and columns.

    Texts without findings, including nulls, are unchanged.
    """
    text = col("row.text")
    findings = col("findings")
    masked = when(size(findings) > 0, _mask_findings(text, findings, mask)).otherwise(
        text
    )
    return (
        _with_findings(docs, rules)
        .select(col("row").withField("text", masked).alias("row"))
        .select("row.*")
    )


def _with_findings(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None = None
) -> DataFrame:
    """Return each input row as the struct ``row``, along with its ``findings``."""
    index = build_trigram_index(docs, _rule_trigrams(rules)) if index is None else index
    df = docs.select(struct("*").alias("row"), *_bitmap_position(col("doc_id")))
    df = df.join(with_join_hint(find_candidates(index, rules)), "block", "left")
    text = coalesce("row.text", lit(""))
    rule_findings = [array().cast(_FINDINGS_TYPE)]
    for rule_idx, rule in enumerate(rules):
        is_candidate = col("admitted")[rule_idx].bitwiseAND(col("bit")) != 0
        should_scan = lit(True) if rule.query == MATCH_ALL else is_candidate
        rule_findings.append(
            when(should_scan, _match_rule(text, rule, rule_idx)).otherwise(
                rule_findings[0]
            )
        )
    # Unlike a projection, a generator is never inlined into the expressions that use its result.
    return df.select(
        "row", explode(array(sort_array(concat(*rule_findings)))).alias("findings")
    )


def _rule_trigrams(rules: Sequence[Rule]) -> set[str]:
    return set().union(*(trigrams_of(rule.query) for rule in rules))


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    """Return a document's ``block`` and ``bit``. Colliding rows share postings, which only adds candidates."""
    numeric_id = coalesce(doc_id.cast("long"), lit(0))
    bit_offset = numeric_id.bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    return shiftright(numeric_id, _BLOCK_BITS).alias("block"), bit.alias("bit")


def _explode_windows(df: DataFrame, width: int, step: int) -> DataFrame:
    starts = f"explode(sequence(1, greatest(length(bytes) - 2, 1), {step})) AS start"
    return df.selectExpr("*", starts).selectExpr(
        "block", "bit", f"substring(bytes, start, {width}) AS bytes"
    )


def _query_to_bitmap_sql(query: Query) -> str:
    if isinstance(query, str):
        return f"coalesce(postings[{sql.text(query)}], 0L)"
    return (
        "("
        + (" & " if isinstance(query, AllOf) else " | ").join(
            sorted(map(_query_to_bitmap_sql, query.parts))
        )
        + ")"
    )


def _match_rule(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Return a rule's findings. Gaps and matches alternate, so offsets are the cumulative sums of their lengths."""

    def build_finding(match: Column, end: Column) -> Column:
        return struct(end - length(match), lit(rule_idx), end, lit(rule.kind))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches, _prefix_scan(lengths, operator.add), build_finding
        ).cast(_FINDINGS_TYPE)
        values = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        valid_spans = zip_with(
            spans,
            values,
            lambda span, value: when(length(value) >= rule.min_length, span),
        )
        return when(size(matches) > 0, array_compact(valid_spans)).otherwise(
            array().cast(_FINDINGS_TYPE)
        )

    return _let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _mask_findings(text: Column, findings: Column, mask: str) -> Column:
    """Replace the findings with ``mask``. The text is read in chunks because ``substring`` scans from the start."""

    def build_masked_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            span_chunks = F.slice(
                chunks,
                (start / _CHUNK_LENGTH).cast("int") + 1,
                ((end - start) / _CHUNK_LENGTH).cast("int") + 2,
            )
            return substring(
                array_join(span_chunks, ""),
                (start % _CHUNK_LENGTH).cast("int") + 1,
                (end - start).cast("int"),
            )

        def mask_segment(finding: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                finding["start"] >= prev_end,
                concat(slice_text(prev_end, finding["start"]), lit(mask)),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(findings, mask_segment), ""), tail)

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_LENGTH}}}+"), 0)
    max_ends = _prefix_scan(findings["end"], greatest)
    return _let(
        chunks,
        lambda chunks: _let(
            max_ends, lambda max_ends: build_masked_text(chunks, max_ends)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sums or maxima by doubling the stride, in O(n log n) rather than O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial)).cast("int")), initial, scan_step
        )

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
