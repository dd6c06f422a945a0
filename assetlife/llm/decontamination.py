"""Detect benchmark contamination in a corpus by winnowing, using only Spark built-in functions.

Winnowing selects the k-gram with the minimum hash in each sliding window of words. The selection
depends only on the window's contents, so a document and a benchmark item that share a window also
share its fingerprint (Schleimer, Wilkerson and Aiken, 2003). After a join on fingerprints, each hit
is expanded to the surrounding candidate windows, which are verified by exact match.

Items shorter than a window are matched by a second winnowing pass, whose window length is that of
the shortest item.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from assetlife.llm.tables import select_id_and_text, deduplicate_by_key, sanitised_text
from assetlife.operators.frames import require_columns
from assetlife.operators.joins import skew_aware_join
from assetlife.workspace import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually because Java tests such a class with a single lookup, but tests ranges one at a time.
_WORD = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Windows winnowed per row. A much larger value would generate code too long for the JVM to compile.
_BLOCK_WINDOWS = 8


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    A window is ``window`` consecutive words of an item; a shorter item is a single window. Matching
    ignores ASCII case, and non-alphanumeric ASCII characters separate words. There are no false
    negatives or false positives, regardless of ``gram``, the number of words per fingerprint.

    Null or empty text has no words. The result has one row per non-null ``doc_id``, even if the
    input has duplicates. Duplicate items count once, and an item with a null id produces hits but
    is omitted from ``item_ids``. An empty benchmark produces no hits. Extra columns in either
    table are ignored.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted strings), ``spans`` (maximal runs
        of matched words, as ``start`` and exclusive ``end``) and ``contaminated``.
    """
    if not 1 <= gram <= window:
        raise ValueError("a fingerprint must have between one word and a whole window")
    require_columns(benchmark, ["item_id", "text"])
    texts = deduplicate_by_key(select_id_and_text(documents), "doc_id")
    windows = materialize(_item_windows(benchmark, window))
    lengths = set(windows.agg(collect_set(F.size("words"))).first()[0])
    short_lengths = sorted(lengths - {window})
    length_groups = {window: [window]} | (
        {short_lengths[0]: short_lengths} if short_lengths else {}
    )

    winnow_length = (
        when(F.size("words") == window, window)
        .otherwise(min(length_groups))
        .alias("sliding")
    )
    prefixes = windows.select(
        winnow_length, F.slice("words", 1, winnow_length).alias("words")
    )
    item_fingerprints = _winnow_fingerprints(
        prefixes, "sliding", list(length_groups), gram
    )
    join_keys = materialize(
        item_fingerprints.filter("length = sliding").select("fingerprint").distinct()
    )
    doc_fingerprints = _winnow_fingerprints(
        texts.select("doc_id", _words()), "doc_id", list(length_groups), gram
    )
    hits = skew_aware_join(doc_fingerprints, join_keys, "fingerprint")
    hits = hits.groupBy("doc_id").agg(collect_set(struct("length", "at")).alias("hits"))

    candidates = _candidate_windows(
        skew_aware_join(texts, materialize(hits), "doc_id"), length_groups, gram
    )
    item_lookup = windows.select(array_join("words", " ").alias("window"), "item_id")
    occurrences = materialize(
        skew_aware_join(candidates, item_lookup.select("window").distinct(), "window")
    )
    items = skew_aware_join(
        occurrences.select("doc_id", "window").distinct(), item_lookup, "window"
    )
    items = items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    word_counts = texts.select(
        "doc_id", regexp_count("text", lit(_WORD)).alias("n_words")
    )
    result = word_counts.join(_merge_hit_spans(occurrences), "doc_id", "left").join(
        items, "doc_id", "left"
    )
    return result.select(
        "doc_id",
        col("n_words").cast("long"),
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the uncontaminated documents with all their columns, deduplicated by ``doc_id``."""
    documents = deduplicate_by_key(documents, "doc_id")
    contaminated = find_contamination(documents, benchmark, window).filter(
        "contaminated"
    )
    return skew_aware_join(
        documents, materialize(contaminated.select("doc_id")), "doc_id", "left_anti"
    )


def _words() -> Column:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct windows of each benchmark item as ``item_id`` and ``words``."""
    items = benchmark.select(col("item_id").cast("string"), sanitised_text())
    starts = sequence(lit(1), greatest(F.size("words") - window + 1, lit(1)))
    slices = transform(starts, lambda start: F.slice("words", start, window))
    windows = items.select("item_id", _words()).select(
        "item_id", explode(slices).alias("words")
    )
    return windows.filter(F.size("words") > 0).distinct()


def _winnow_fingerprints(
    df: DataFrame, id_col: str, lengths: Sequence[int], gram: int
) -> DataFrame:
    """Winnow ``words`` into rows of ``id_col``, ``length``, position ``at`` and ``fingerprint``.

    ``length`` is the length of the window that selected the fingerprint. Higher-order array
    functions are interpreted, so the words are split into short overlapping blocks whose hashes and
    minima are plain columns that support codegen. A fingerprint selected by two adjacent blocks
    appears twice.
    """
    block_size = _BLOCK_WINDOWS + max(lengths) - 1
    offset_bits = block_size.bit_length()
    last_start = greatest(F.size("words") - min(lengths), lit(0))
    block_starts = sequence(lit(0), last_start, lit(_BLOCK_WINDOWS))
    blocks = transform(
        block_starts, lambda offset: F.slice("words", offset + 1, block_size)
    )
    hashes = {f"word_{pos}": xxhash64(get("words", pos)) for pos in range(block_size)}

    keys, minima, new_minima = {}, {}, []
    for length in lengths:
        width = min(gram, length)
        names = [
            f"key_{length}_{pos}" for pos in range(_BLOCK_WINDOWS + length - width)
        ]
        for pos, name in enumerate(names):
            # Pack the position into the low bits so that hash ties resolve to the leftmost k-gram.
            gram_hash = xxhash64(lit(length), *list(hashes)[pos : pos + width])
            keys[name] = shiftleft(gram_hash, offset_bits).bitwiseOR(pos)
        for start in range(_BLOCK_WINDOWS):
            key_cols = names[start : start + length - width + 1]
            name = f"least_{length}_{start}"
            minima[name] = least(*key_cols) if len(key_cols) > 1 else col(key_cols[0])
            is_new = (
                col(name) != col(f"least_{length}_{start - 1}") if start else lit(True)
            )
            new_minima.append(when(is_new & (col("size") >= start + length), col(name)))

    selected = (
        df.select(id_col, posexplode_outer(blocks).alias("block", "words"))
        .withColumns({"size": F.size("words"), **hashes})
        .withColumns(keys)
        .withColumns(minima)
        .select(
            id_col, "block", posexplode_outer(array(*new_minima)).alias("number", "key")
        )
    )
    offset_in_block = col("key").bitwiseAND((1 << offset_bits) - 1).cast("int")
    return selected.filter("key IS NOT NULL").select(
        id_col,
        get(lit(list(lengths)), expr(f"int(number div {_BLOCK_WINDOWS})")).alias(
            "length"
        ),
        (col("block") * _BLOCK_WINDOWS + offset_in_block).alias("at"),
        shiftright("key", offset_bits).alias("fingerprint"),
    )


def _candidate_windows(
    hit_texts: DataFrame, length_groups: Mapping[int, list[int]], gram: int
) -> DataFrame:
    """Expand each document's ``hits`` into candidate windows, with their words joined as a string.

    ``length_groups`` maps each winnowing window length to the candidate lengths to generate for it.
    """
    length_map = create_map(
        *(lit(part) for entry in length_groups.items() for part in entry)
    )

    def build_candidate(start: Column, size: Column) -> Column:
        window_text = array_join(F.slice("words", start + 1, size), " ").alias("window")
        candidate = struct(start.alias("start"), size.alias("length"), window_text)
        return when(start + size <= F.size("words"), candidate)

    def expand_hit(hit: Column) -> Column:
        min_start = greatest(hit["at"] - greatest(hit["length"] - gram, lit(0)), lit(0))
        starts = sequence(min_start, hit["at"])
        return flatten(
            transform(
                length_map[hit["length"]],
                lambda size: transform(
                    starts, lambda start: build_candidate(start, size)
                ),
            )
        )

    candidates = inline(flatten(transform("hits", expand_hit)))
    return hit_texts.select("doc_id", "hits", _words()).select("doc_id", candidates)


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Count each document's matched words and merge them into maximal contiguous spans."""
    position = explode(sequence("start", col("start") + col("length") - 1))
    positions = occurrences.select("doc_id", position.alias("word"))
    doc_hits = positions.groupBy("doc_id").agg(
        sort_array(collect_set("word")).alias("hit")
    )
    next_positions = transform("hit", lambda pos: pos + 1)
    spans = zip_with(
        array_except("hit", next_positions),
        array_except(next_positions, "hit"),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return doc_hits.select("doc_id", F.size("hit").alias("n_hit"), spans.alias("spans"))
