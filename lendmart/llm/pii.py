"""Information-theoretic PII sanitisation, based on Sánchez and Batet, "C-sanitized" (2016).

Protected entities are email addresses, IP addresses, card numbers and phone numbers, detected by regex. Masking an
entity is not enough if other words in the text can re-identify it. Each term's pointwise mutual information (PMI)
with an entity is computed over the whole corpus and compared with the entity's information content. A term that
discloses too much is generalised, or redacted if its generalisation would still disclose too much.

The implementation uses only built-in Spark functions and runs in time linear in the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_union,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode_outer,
    forall,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    ln,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from lendmart.llm.steps import let, store, store_with_count, store_with_metrics
from lendmart.operators.joins import broadcast_if_small, union_all

# Regexes for the protected entities. The possessive quantifiers and lookbehinds don't change what matches; they stop
# the regex engine from recursing on long runs or retrying at every character of a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SPAN_KINDS = [*PATTERNS, "generalised", "removed"]
REDACTION_PLACEHOLDER = "[REDACTED]"

# A much cheaper prefilter that matches every text containing a valid entity.
_ENTITY_PREFILTER_PATTERN = (
    r"(?=[@+0-9])(?:@|\+[0-9]|[0-9](?:\.[0-9]++){3}|[0-9](?:[ -]?[0-9]){12})"
)
_TERM_PATTERN = r"[\p{L}\p{N}]++"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_BLOCK_LENGTH = 256


def truncate(term: Column) -> Column:
    """Generalise a term to its first three characters, as with postcodes. Return null if it has three or fewer."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


def sanitise(
    docs: DataFrame,
    threshold: float = 0.9,
    least_documents: int = 1,
    generalise: Callable[[Column], Column] = truncate,
) -> DataFrame:
    """Add ``spans``, the locations of PII in the full ``text``, and ``sanitised``, the text with those spans masked.

    Each span has a ``kind`` from ``SPAN_KINDS``, a ``start`` and an exclusive ``end`` in code points; spans are sorted
    by those fields. An entity is replaced by its kind, e.g. ``[EMAIL]``. Where spans overlap, their union is masked.

    A term is a run of letters and digits outside any entity. It co-occurs with an entity if a text contains both, at
    any distance. It is risky if they co-occur in at least ``least_documents`` distinct texts and it discloses at least
    the fraction ``threshold`` of the entity's information content. A risky term is masked throughout every document
    that mentions the entity; documents without entities are never changed. ``generalise`` maps a lowercase term to a
    broader form, or null. Counts cannot distinguish a name from an equally rare word, so both are masked.

    Null or empty text has no spans and is left unchanged. All rows are returned, including duplicates, and no id
    column is required. Empty input stays empty. Other columns pass through, but existing output columns are
    overwritten.
    """
    rows = docs.select(struct("*").alias("row"), col("text").cast("string"))
    is_candidate = coalesce(col("text").rlike(_ENTITY_PREFILTER_PATTERN), lit(False))
    weighted = _with_weights(rows)
    candidates = weighted.filter(is_candidate).select(
        "row", "weight", monotonically_increasing_id().alias("doc")
    )
    candidates = store(candidates, "pii-suspects").withColumn(
        "text", make_valid_utf8(col("row.text").cast("string"))
    )

    mentions = store(_find_entities(candidates), "pii-mentions")
    spans = mentions.selectExpr(
        "doc", "kind", "start", "end", "'[' || upper(kind) || ']' AS replacement"
    )
    # Replace entities with spaces so that terms keep their offsets and no generalisation can leak part of an entity.
    masked = _replace_spans(
        candidates, spans, repeat(lit(" "), col("end") - greatest("start", "hidden_to"))
    )
    masked = store(
        masked.selectExpr(
            "doc", "weight", "sanitised AS text", "size(spans) AS entities"
        ),
        "pii-blanked",
    )
    corpus = union_all(
        df.select("text", "weight") for df in (weighted.filter(~is_candidate), masked)
    )
    pii_docs = masked.filter("entities > 0")
    redactions = _plan_term_redactions(
        corpus, pii_docs, mentions, threshold, least_documents, generalise
    )
    spans = spans.unionByName(_find_term_spans(pii_docs, redactions))

    empty_spans = array().cast(_SPANS_TYPE).alias("spans")
    unchanged = rows.filter(~is_candidate).select(
        "row", empty_spans, col("text").alias("sanitised")
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("spans", "sanitised")
    ]
    redacted = _replace_spans(candidates, spans, col("replacement")).select(
        *unchanged.columns
    )
    return unchanged.unionByName(redacted).select(
        *passthrough_cols, "spans", "sanitised"
    )


def _find_entities(docs: DataFrame) -> DataFrame:
    """Return ``doc``, ``kind``, ``start``, ``end`` and the normalized ``entity`` of each match valid for its kind."""
    matches = union_all(
        _extract_matches(docs, lit(PATTERNS[kind])).withColumn("kind", lit(kind))
        for kind in PATTERNS
    )
    kind = col("kind")
    digits = regexp_replace("value", "[^0-9]", "")
    is_valid = (
        when(
            kind == "ip",
            forall(split("value", r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            kind == "card", when(length(digits).between(13, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )
    entity = (
        when(kind.isin("card", "phone"), digits)
        .otherwise(lower("value"))
        .alias("entity")
    )
    return (
        _with_positions(matches, "doc", "kind")
        .filter(is_valid)
        .select("doc", "kind", "start", "end", entity)
    )


def _passes_luhn(digits: Column) -> Column:
    weighted = transform(
        split(reverse(digits), ""),
        lambda digit, index: digit.cast("int") * (1 + index % 2),
    )
    return (
        aggregate(
            weighted,
            lit(0),
            lambda total, value: total + value - (value > 9).cast("int") * 9,
        )
        % 10
        == 0
    )


def _extract_matches(docs: DataFrame, pattern: Column) -> DataFrame:
    """Return each match's ``doc``, ``number`` and ``value``, and the ``gap`` in characters since the previous match."""
    values = regexp_extract_all("text", pattern, 0).alias("value")
    gaps = transform(split("text", pattern), lambda gap: length(gap)).alias("gap")
    numbered = docs.select(
        "doc", posexplode(arrays_zip(values, gaps)).alias("number", "match")
    )
    return numbered.select("doc", "number", "match.*").filter(isnotnull("value"))


def _with_positions(matches: DataFrame, *partition_cols: str) -> DataFrame:
    end = (
        F.sum(col("gap") + length("value"))
        .over(Window.partitionBy(*partition_cols).orderBy("number"))
        .cast("int")
    )
    return matches.withColumn("end", end).withColumn(
        "start", col("end") - length("value")
    )


def _with_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that sums to 1 across the duplicates of each text."""
    hashed = df.withColumn("digest", unhex(sha2(coalesce("text", lit("")), 256)))
    duplicates = broadcast_if_small(
        *store_with_count(
            hashed.groupBy("digest").count().filter("count > 1"), "pii-copies"
        )
    )
    return hashed.join(duplicates, "digest", "left").selectExpr(
        *df.columns, "1 / coalesce(count, 1) AS weight"
    )


def _count_distinct_texts() -> Column:
    """Count distinct texts by summing the ``weight`` column."""
    return F.round(F.sum("weight")).cast("long")


def _group_entities(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return one row per ``doc`` and entity ``group``, with the group's document frequency in ``with_entity``.

    Entities that appear in exactly the same documents have the same co-occurrence counts with every term. Scoring
    them as one group avoids a cross product of addresses and terms when a document holds a long address list.
    """
    doc_entities = (
        mentions.select("doc", "entity")
        .distinct()
        .join(docs.select("doc", "weight"), "doc")
    )
    group_key = concat_ws(
        ":", F.min("doc"), count("*"), bit_xor(xxhash64("doc"))
    ).alias("group")
    entities = store(
        doc_entities.groupBy("entity").agg(
            group_key, _count_distinct_texts().alias("with_entity")
        ),
        "pii-entities",
    )
    return store(
        mentions.join(entities, "entity")
        .select("doc", "group", "with_entity")
        .distinct(),
        "pii-groups",
    )


def _plan_term_redactions(
    corpus: DataFrame,
    docs: DataFrame,
    mentions: DataFrame,
    threshold: float,
    least_documents: int,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return each risky ``term`` per ``doc``, with its generalisation in ``broader`` (null if none is safe)."""
    terms = let(
        _extract_terms(col("text")),
        lambda words: array_union(
            words, transform(words, lambda term: generalise(term))
        ),
    )

    # Add an empty sentinel term to every document so that the same pass also computes the corpus size.
    corpus_terms = corpus.select(
        "weight", explode_outer(array_append(terms, "")).alias("term")
    )
    frequencies, totals = store_with_metrics(
        corpus_terms.groupBy("term")
        .agg(_count_distinct_texts().alias("with_term"))
        .filter(col("with_term") >= least_documents),
        "pii-terms",
        F.max("with_term").alias("documents"),
    )

    def is_risky(cooccurrence_col: str) -> Column:
        information_content = ln(lit(totals["documents"] or 1) / col("with_entity"))
        pmi = information_content + ln(col(cooccurrence_col) / col("with_term"))
        return (
            (col(cooccurrence_col) >= least_documents)
            & (pmi > 0)
            & (pmi >= threshold * information_content)
        )

    # Prune pairs that would be safe even if the term appeared in all of the entity's documents.
    pairs = store(
        docs.select("doc", "weight", explode_outer(terms).alias("term"))
        .join(frequencies, "term")
        .join(_group_entities(docs, mentions), "doc")
        .filter(is_risky("with_entity")),
        "pii-pairs",
    )
    pair_counts = pairs.groupBy("group", "term", "with_entity", "with_term").agg(
        _count_distinct_texts().alias("with_both")
    )
    risky_pairs = store(
        pair_counts.filter(is_risky("with_both")).select("group", "term"), "pii-risks"
    )
    return (
        pairs.join(risky_pairs, ["group", "term"])
        .withColumn("broader", generalise(col("term")))
        .join(
            risky_pairs.selectExpr(
                "group", "term AS broader", "true AS is_still_risky"
            ),
            ["group", "broader"],
            "left",
        )
        .groupBy("doc", "term")
        .agg(when(count("is_still_risky") == 0, F.min("broader")).alias("broader"))
    )


def _find_term_spans(docs: DataFrame, redactions: DataFrame) -> DataFrame:
    """Return a span for every occurrence of a risky term in documents that mention an entity it discloses."""
    return (
        _with_positions(_extract_matches(docs, lit(_TERM_PATTERN)), "doc")
        .withColumn("term", lower("value"))
        .join(redactions, ["doc", "term"])
        .withColumn("kind", when(isnull("broader"), "removed").otherwise("generalised"))
        .select(
            "doc",
            "kind",
            "start",
            "end",
            coalesce("broader", lit(REDACTION_PLACEHOLDER)).alias("replacement"),
        )
    )


def _replace_spans(docs: DataFrame, spans: DataFrame, replacement: Column) -> DataFrame:
    """Add the ``spans`` array and ``sanitised``, the text with each span replaced by ``replacement``."""
    rank = array_position(lit(SPAN_KINDS), col("kind"))
    window_spec = Window.partitionBy("doc").orderBy("start", desc("end"), "rank")
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    span = struct("kind", "start", "end").alias("span")
    edit_struct = struct("hidden_to", "start", "replacement")
    extends_mask = col("end") > col("hidden_to")
    doc_edits = (
        spans.withColumn("rank", rank)
        .withColumn("hidden_to", coalesce(F.max("end").over(preceding_rows), lit(0)))
        .withColumn("replacement", replacement)
        .groupBy("doc")
        .agg(
            sort_array(collect_list(struct("rank", span))).alias("listed"),
            sort_array(collect_list(when(extends_mask, edit_struct))).alias("edits"),
            F.max("end").alias("last_end"),
        )
    )

    def apply_edit(blocks: Column, edit: Column) -> Column:
        return concat(
            _substring_from_blocks(
                blocks, edit.hidden_to, greatest(edit.start, edit.hidden_to)
            ),
            edit.replacement,
        )

    head = array_join(
        let(
            _split_into_blocks("text"),
            lambda blocks: transform("edits", lambda edit: apply_edit(blocks, edit)),
        ),
        "",
    )
    redacted = concat(head, substr("text", col("last_end") + 1))
    return docs.join(doc_edits, "doc", "left").select(
        *docs.columns,
        coalesce(col("listed.span"), array().cast(_SPANS_TYPE)).alias("spans"),
        when(isnull("last_end"), col("text")).otherwise(redacted).alias("sanitised"),
    )


def _extract_terms(text: Column) -> Column:
    """Extract distinct alphanumeric terms. Lowercasing comes last because it can introduce combining marks."""
    terms = regexp_extract_all(coalesce(text, lit("")), lit(_TERM_PATTERN), 0)
    return transform(array_distinct(terms), lambda term: lower(term))


def _split_into_blocks(text_col: str) -> Column:
    """Split text into fixed-length blocks for random access, since ``substring`` scans from the start on every call."""
    return regexp_extract_all(text_col, lit(f"(?s).{{1,{_BLOCK_LENGTH}}}+"), 0)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first, last = ((position / _BLOCK_LENGTH).cast("int") for position in (start, end))
    return substring(
        array_join(F.slice(blocks, first + 1, last - first + 1), ""),
        start % _BLOCK_LENGTH + 1,
        end - start,
    )
