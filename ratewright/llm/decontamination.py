"""Find benchmark passages in training documents by winnowing, using only built-in functions.

Both sides hash their word k-grams and keep the minimum hash of each sliding window. Identical
spans of ``window`` words select the same hash at the same offset, so joining on fingerprints has
no false negatives (Schleimer, Wilkerson and Aiken, 2003). Each candidate is expanded to its full
span and verified word for word, and overlapping spans are merged into passages.

The benchmark goes through a regular join, so it may be any size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ratewright.llm.columns import (
    ascii_lower,
    bind_once,
    indices,
    pack_rows,
    sanitize_text,
)
from ratewright.llm.sieve import bloom_anti_join, bloom_inner_join
from ratewright.operators.joins import join_groups_null_safe, look_up
from ratewright.sources.workspace import materialize

WINDOW_WORDS = 13
KGRAM_WORDS = 7
MIN_HIT_PERCENT = 5

# Non-alphanumeric ASCII. Java matches an enumerated character class three times faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)

# doc_id may be duplicated or null, so the text hash is part of the join key.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]

_POSITION_MASK = 2**31 - 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, item_ids, passages and contaminated for each input row.

    A window is ``window`` consecutive words of a ``benchmark`` item (item_id, text), or the whole
    item if it is shorter. A word is a hit if it falls within a matching window; ``passages`` holds
    the (start, end) word offsets of the matched spans. A document is contaminated if it has hits
    and they account for at least ``min_hit_percent`` of its words.

    Null and empty texts have no words and never match, on either side. Rows with duplicate or
    null ids are evaluated independently. Items with a null id produce hits but are omitted from
    ``item_ids``.
    """
    n_words = size(_split_words(sanitize_text())).cast("long")
    word_counts = documents.select("doc_id", _text_hash(), n_words.alias("n_words"))
    hits = _hits(documents, benchmark, window).drop("n_words")
    n_hit = coalesce(array_size("hit_words"), lit(0)).cast("long")
    return join_groups_null_safe(word_counts, hits, _DOCUMENT_KEYS, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce(_merge_hits_into_passages(col("hit_words")), array()).alias(
            "passages"
        ),
        _is_contaminated(n_hit, min_hit_percent).alias("contaminated"),
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    hits = _hits(documents, benchmark, window)
    contaminated_df = hits.filter(
        _is_contaminated(size("hit_words").cast("long"), min_hit_percent)
    )
    packed_df = pack_rows(documents, "doc_id", _text_hash())
    return bloom_anti_join(packed_df, contaminated_df, _DOCUMENT_KEYS).select("row.*")


def winnow(words: Column, kgram_size: int, guarantee_threshold: int) -> Column:
    """Return (at, fingerprint) of the minimum k-gram hash in every ``guarantee_threshold`` words.

    Ties go to the leftmost hash, and each position is returned once.
    """

    def select_fingerprints(hashes: Column) -> Column:
        # Pack the position into the low bits so the minimum hash also encodes its position.
        packed_hashes = transform(
            hashes, lambda value, pos: value.bitwiseAND(~_POSITION_MASK) + pos
        )
        min_hashes = array_distinct(
            _sliding_reduce(packed_hashes, guarantee_threshold - kgram_size + 1, least)
        )
        return transform(
            transform(
                min_hashes, lambda value: value.bitwiseAND(_POSITION_MASK).cast("int")
            ),
            lambda pos: struct(pos.alias("at"), hashes[pos].alias("fingerprint")),
        )

    word_hashes = transform(words, lambda word: xxhash64(word))
    return bind_once(
        _sliding_reduce(word_hashes, kgram_size, xxhash64), select_fingerprints
    )


def _hits(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return n_words, sorted hit_words and item_ids for each document with a matching window."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    windows = _benchmark_windows(benchmark, window)
    # Items shorter than a k-gram need a smaller k, so this collects at most KGRAM_WORDS rows.
    thresholds_by_k = dict(windows.groupBy("gram").agg(F.min("length")).collect()) or {
        KGRAM_WORDS: WINDOW_WORDS
    }

    texts = documents.select("doc_id", _text_hash(), "text")
    fingerprints = bind_once(
        _case_folded_words(sanitize_text()),
        lambda words: concat(
            *(winnow(words, *params) for params in thresholds_by_k.items())
        ),
    )
    candidate_spans = transform(
        "placements",
        lambda placement: struct(
            (col("at") - placement.offset).alias("start"),
            placement.length.alias("length"),
        ),
    )
    candidates = (
        texts.select(*_DOCUMENT_KEYS, inline(fingerprints))
        .transform(
            look_up,
            _build_anchor_index(windows, thresholds_by_k),
            "inner",
            "fingerprint",
        )
        .select(*_DOCUMENT_KEYS, explode(candidate_spans).alias("stretch"))
        .filter("stretch.start >= 0")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set("stretch").alias("stretches"))
    )
    hit_positions = transform(
        collect_set("stretch"),
        lambda span: sequence(span.start, span.start + span.length - 1),
    )
    hits = (
        bloom_inner_join(texts, materialize(candidates, "candidates"), _DOCUMENT_KEYS)
        .select(
            *_DOCUMENT_KEYS,
            inline(bind_once(_normalized_words(), _extract_candidate_phrases)),
        )
        .join(windows.select("phrase", "item_id").distinct(), "phrase")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            sort_array(array_distinct(flatten(hit_positions))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return materialize(hits, "hits")


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def extract_windows(words: Column) -> Column:
        starts = indices(greatest(size(words) - window + 1, lit(1)))
        return array_distinct(
            transform(starts, lambda i: F.slice(words, i + 1, window))
        )

    return (
        benchmark.select(
            "item_id",
            explode(bind_once(_normalized_words(), extract_windows)).alias("words"),
        )
        .filter(size("words") > 0)
        .withColumns({"phrase": array_join("words", " "), "length": size("words")})
        .withColumn("gram", least("length", lit(KGRAM_WORDS)))
    )


def _build_anchor_index(
    windows: DataFrame, thresholds_by_k: dict[int, int]
) -> DataFrame:
    """Map each benchmark fingerprint to its small set of (offset, length) pairs within windows."""
    words = _case_folded_words(col("phrase"))
    first_fingerprint = coalesce(
        *(
            when(windows.gram == k, winnow(words, k, threshold)[0])
            for k, threshold in thresholds_by_k.items()
        )
    )
    return (
        windows.select("length", inline(array(first_fingerprint)))
        .groupBy("fingerprint")
        .agg(
            collect_set(struct(col("at").alias("offset"), "length")).alias("placements")
        )
    )


def _extract_candidate_phrases(words: Column) -> Column:
    in_bounds_spans = F.filter(
        "stretches", lambda span: span.start + span.length <= size(words)
    )
    return transform(
        in_bounds_spans,
        lambda span: struct(
            span.alias("stretch"),
            array_join(F.slice(words, span.start + 1, span.length), " ").alias(
                "phrase"
            ),
            size(words).alias("n_words"),
        ),
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values from two halves that may overlap by one."""
    if width == 1:
        return values

    def combine_halves(halves: Column) -> Column:
        count = greatest(size(halves) - width // 2, lit(0))
        left = F.slice(halves, 1, count)
        right = F.slice(halves, width // 2 + 1, count)
        return zip_with(left, right, lambda a, b: combine(a, b))

    return bind_once(
        _sliding_reduce(values, width - width // 2, combine), combine_halves
    )


def _merge_hits_into_passages(hit_words: Column) -> Column:
    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            hit_words, lambda pos, i: ~get(hit_words, i + step).eqNullSafe(pos + step)
        )

    return zip_with(
        find_run_boundaries(-1),
        find_run_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _is_contaminated(n_hit: Column, min_hit_percent: float) -> Column:
    return (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))


def _split_words(text: Column) -> Column:
    return array_remove(split(text, f"[{_SEPARATORS}]+"), "")


def _normalized_words() -> Column:
    return _split_words(ascii_lower(sanitize_text()))


def _case_folded_words(text: Column) -> Column:
    """Lowercase all letters and split into words.

    This is far cheaper than ASCII-only lowercasing and can only add candidates. Capital sigma is
    replaced first because its lowercase form would otherwise depend on the next word.
    """
    return _split_words(lower(replace(text, lit("Σ"), lit("σ"))))


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")
