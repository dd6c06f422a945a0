"""Detect and remove exact and near-duplicate passages using seed-chain-align.

1. Extract seeds from each document as the minimizers of its word k-mers. Seeds are short and
   dense enough that at least one survives the edits allowed in a passage.
2. Join each seed to the first document that contains it. The number of matches is therefore
   linear, rather than quadratic, in the number of documents sharing a passage.
3. Where a span is fully matched but not by a single source, add every passage-length k-mer as an
   extra seed, so earlier documents containing only parts of a passage cannot mask it.
   For near-duplicates, link matches to different sources into extra seeds.
4. Chain each document's matches, separately for each source.
5. Drop chains whose surrounding texts share fewer word bigrams than a passage requires.
6. Fetch the pages covered by each chain from both documents and align their words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from assetlife.llm.batches import list_array, sizes_to_offsets, text_chunks
from assetlife.llm.excerpts import aligned_passages
from assetlife.llm.holders import (
    PACKED_SEEDS_SCHEMA,
    SEEDS_PER_BUCKET,
    group_matches_by_document,
    first_holders,
    listed_matches,
    pack_matches,
    pack_seeds,
    unpack_matches,
)
from assetlife.llm.seeds import (
    PassageSearchConfig,
    chain_documents,
    linked_seeds,
    minimizer_seeds,
    passage_seeds,
    has_enough_shared_bigrams,
    find_unresolved_starts,
    word_prints,
)
from assetlife.llm.tables import (
    Store,
    flat_map_rows,
    select_id_and_text,
    deduplicate_by_key,
    scratch_tables,
)
from assetlife.operators.frames import union_all
from assetlife.operators.joins import skew_aware_join
from assetlife.settings import TEXT_BYTES_PER_BATCH
from assetlife.workspace import materialize, eager_shuffle_cleanup

# Each pass rehashes all words. At this many passes, the seeds are no longer the largest shuffle.
_MAX_SHUFFLE_PASSES = 3

_BYTES_PER_WORD = 3
_PAGE_WORDS = 256
_PAGE_PATTERN = re.compile(rf"(?:\s*+\S++){{1,{_PAGE_WORDS}}}", re.ASCII)

_UNRESOLVED_STARTS_SCHEMA = "doc_id long, starts array<long>"
_CHAINS_SCHEMA = "doc_id long, chain int, source long, fragments array<array<int>>"
_FINGERPRINTS_SCHEMA = "holder long, prints binary"
_PAGES_SCHEMA = "holder long, page long, start long, text string"
_PASSAGES_SCHEMA = (
    "doc_id long, source_doc_id long, start long, end long, source_start long, source_end long, "
    "n_words long, edits long, identity double"
)


def find_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find passages that duplicate a passage in a document with a smaller ID.

    Words are split on ASCII whitespace and compared ignoring ASCII case. All exact duplicates are
    found. A near-duplicate always shares a seed with its source; if all shared seeds occur in even
    earlier documents, it also needs an intact linked seed. Duplicates within a single document are
    ignored. Passages may overlap, but those fully contained in another are dropped.

    Null, empty or short texts and rows with a null ID produce no passages. Duplicate rows count as
    one document. Other columns are ignored, and empty input returns no rows.

    Returns:
        One row per passage: ``doc_id``, ``source_doc_id``, ``start`` and exclusive ``end`` in code
        points, ``source_start``, ``source_end``, ``n_words``, ``edits`` and ``identity``.
    """
    spark = documents.sparkSession
    with eager_shuffle_cleanup(spark), scratch_tables(spark) as store:
        texts = deduplicate_by_key(select_id_and_text(documents), "doc_id")
        chains = _build_chains(texts, search, store)
        chains = store(_prefilter_chains(chains, texts, search, store))
        excerpts = _join_excerpts(chains, texts, search, store)
        aligned = excerpts.mapInArrow(
            partial(aligned_passages, search=search), _PASSAGES_SCHEMA
        )
        doc_window = Window.partitionBy("doc_id").orderBy(
            "start", desc("end"), *aligned.columns
        )
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        maximal_passages = aligned.withColumn(
            "reached", zeroifnull(prev_max_end)
        ).filter("end > reached")
        return materialize(maximal_passages.drop("reached"))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages found by ``find_passages`` from the text, keeping all rows and columns."""
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    spans_by_doc = passages.groupBy("doc_id").agg(sorted_spans.alias("cuts"))

    def slice_text(start: Column, end: Column) -> Column:
        return substring("row.text", (start + 1).cast("int"), (end - start).cast("int"))

    def skip_span(acc: Column, span: Column) -> Column:
        retained_text = concat(acc["kept"], slice_text(acc["end"], span["start"]))
        return struct(
            retained_text.alias("kept"), greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["kept"], slice_text(acc["end"], length("row.text")))

    initial_acc = struct(lit("").alias("kept"), lit(0).cast("long").alias("end"))
    cleaned_text = coalesce(
        aggregate("cuts", initial_acc, skip_span, append_remainder), "row.text"
    )
    joined = skew_aware_join(
        documents.select("doc_id", struct("*").alias("row")),
        spans_by_doc,
        "doc_id",
        "left",
    )
    return joined.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _build_chains(
    texts: DataFrame, search: PassageSearchConfig, store: Store
) -> DataFrame:
    """Build and store each document's numbered chains, with their ``source`` and ``fragments``.

    Seeds and matches are larger than the texts, so a large corpus is shuffled in multiple passes.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_passes = min(
        total_bytes // TEXT_BYTES_PER_BATCH.get(spark) + 1, _MAX_SHUFFLE_PASSES
    )
    num_buckets = num_passes * (
        total_bytes // (num_passes * _BYTES_PER_WORD * SEEDS_PER_BUCKET) + 1
    )

    def match_seeds(
        df: DataFrame, seed_fn: Callable, chunk_fn: Callable = text_chunks
    ) -> DataFrame:
        def generate_packed_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pack_seeds(seed_fn(chunk, search), num_buckets)
                for chunk in chunk_fn(batches)
            )

        return first_holders(
            df.mapInArrow(generate_packed_seeds, PACKED_SEEDS_SCHEMA), num_buckets
        )

    def make_seed_fn(pass_idx: int) -> Callable:
        return partial(minimizer_seeds, turn=pass_idx, turns=num_passes)

    def find_unresolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in listed_matches(filter(len, batches)):
            match_arrays = batch["matches"].to_numpy(zero_copy_only=False)
            starts = [
                find_unresolved_starts(matches.reshape(-1, 3), search)
                for matches in match_arrays
            ]
            sizes = np.fromiter(map(len, starts), np.int64)
            starts_array = list_array(np.concatenate(starts), sizes_to_offsets(sizes))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "starts": starts_array}
            ).filter(sizes > 0)

    def chain_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (chain_documents(batch, search) for batch in listed_matches(batches))

    with scratch_tables(spark) as chaining_store:
        with scratch_tables(spark) as grouping_store:
            pass_matches = [
                grouping_store(match_seeds(texts, make_seed_fn(i)))
                for i in range(num_passes)
            ]
            doc_matches = chaining_store(
                group_matches_by_document(union_all(pass_matches), num_buckets)
            )

        unresolved = chaining_store(
            doc_matches.mapInArrow(find_unresolved, _UNRESOLVED_STARTS_SCHEMA)
        )
        # Materialize first: matching and unpacking in one stage would need two Python workers per task.
        packed_matches = chaining_store(
            match_seeds(skew_aware_join(texts, unresolved, "doc_id"), passage_seeds)
        )
        long_matches = unpack_matches(packed_matches).filter("source < doc_id")
        exact_matches = _as_short_matches(long_matches, search).drop("step")
        linked_matches = match_seeds(doc_matches, linked_seeds, listed_matches)
        extra_matches = chaining_store(
            pack_matches(exact_matches, num_buckets)
        ).unionByName(chaining_store(linked_matches))

        chains = []
        all_matches = concat("matches", coalesce("further", lit(b"")))
        for pass_idx in range(num_passes):
            is_in_pass = col("bucket") % num_passes == pass_idx
            extra_by_doc = group_matches_by_document(
                extra_matches.filter(is_in_pass), num_buckets // num_passes
            )
            extra_by_doc = extra_by_doc.select(
                "doc_id", col("matches").alias("further")
            )
            combined = doc_matches.filter(is_in_pass).join(
                extra_by_doc.hint("merge"), "doc_id", "left"
            )
            combined = combined.select("doc_id", all_matches.alias("matches"))
            chains.append(store(combined.mapInArrow(chain_matches, _CHAINS_SCHEMA)))
        return union_all(chains)


def _as_short_matches(matches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Explode passage-length matches into seed-length matches.

    Of the matches starting in one passage-length block, the first and last cover all the others.
    """
    match = struct("at", "source", "source_at")
    blocks = matches.groupBy("doc_id", floor(col("at") / search.min_words))
    boundary_matches = blocks.agg(array(F.min(match), F.max(match)).alias("outer"))
    max_offset = search.min_words - search.seed_words
    offsets = explode(lit([*range(0, max_offset, search.stride), max_offset]))
    exploded = boundary_matches.select("doc_id", inline("outer")).withColumn(
        "step", offsets
    )
    return exploded.withColumns(
        {name: col(name) + col("step") for name in ("at", "source_at")}
    )


def _prefilter_chains(
    chains: DataFrame, texts: DataFrame, search: PassageSearchConfig, store: Store
) -> DataFrame:
    """Keep chains that could yield a passage, using one-byte fingerprints of the words in range."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_candidate = has_enough_shared_bigrams(
                batch["near_0"], batch["near_1"], search
            )
            yield batch.drop_columns(["near_0", "near_1"]).filter(is_candidate)

    fingerprints = texts.mapInArrow(
        lambda batches: map(word_prints, text_chunks(batches)), _FINGERPRINTS_SCHEMA
    )
    fingerprints = store(fingerprints).hint("merge")
    for side, join_key in ((1, "source"), (0, "doc_id")):
        last_fragment = element_at("fragments", -1)
        start = greatest(col("fragments")[0][side] - search.reach, lit(0))
        context = substring(
            "prints",
            start + 1,
            last_fragment[side] + last_fragment[2] + search.reach - start,
        )
        chains = chains.join(
            fingerprints.withColumnRenamed("holder", join_key), join_key
        )
        chains = chains.withColumn(f"near_{side}", context).drop("prints")
    projected = chains.select(
        "doc_id", "chain", "source", "fragments", "near_0", "near_1"
    )
    return projected.mapInArrow(filter_candidates, _CHAINS_SCHEMA)


def _join_excerpts(
    chains: DataFrame, texts: DataFrame, search: PassageSearchConfig, store: Store
) -> DataFrame:
    """Join each chain to the consecutive pages of both documents that its alignment may need."""

    def get_page_requests(side: int, id_col: str) -> DataFrame:
        first_page = (
            f"greatest(fragments[0][{side}] - {search.reach}, 0) div {_PAGE_WORDS}"
        )
        last_page = f"(tail[{side}] + tail[2] + {search.reach}) div {_PAGE_WORDS}"
        return chains.withColumn("tail", element_at("fragments", -1)).selectExpr(
            "doc_id",
            "chain",
            f"{side} AS side",
            f"{id_col} AS holder",
            f"explode(sequence({first_page}, {last_page})) AS page",
        )

    def extract_pages(
        doc_id: int, text: str, page_numbers: np.ndarray
    ) -> Iterator[tuple]:
        start = 0
        page_numbers = set(page_numbers.tolist())
        for page_number in range(max(page_numbers) + 1):
            if not (page := _PAGE_PATTERN.match(text, start)):
                break
            if page_number in page_numbers:
                yield doc_id, page_number, start, page[0]
            start = page.end()

    page_requests = get_page_requests(0, "doc_id").union(get_page_requests(1, "source"))
    requests_by_doc = store(
        page_requests.groupBy("holder").agg(collect_set("page").alias("wanted"))
    )
    requested_docs = skew_aware_join(
        texts.toDF("holder", "text"), requests_by_doc, "holder"
    )
    pages = store(flat_map_rows(requested_docs, extract_pages, _PAGES_SCHEMA))

    def build_excerpt_aggs(side: int) -> list[Column]:
        page = when(col("side") == side, struct("page", "start", "text"))
        sorted_pages = sort_array(collect_list(page))
        return [
            (sorted_pages[0]["page"] * _PAGE_WORDS).alias(f"first_word_{side}"),
            sorted_pages[0]["start"].alias(f"first_character_{side}"),
            array_join(sorted_pages["text"], "").alias(f"text_{side}"),
        ]

    chain_pages = page_requests.join(pages, ["holder", "page"]).repartition(
        "doc_id", "chain"
    )
    excerpts = chain_pages.groupBy("doc_id", "chain").agg(
        *build_excerpt_aggs(0), *build_excerpt_aggs(1)
    )
    return chains.join(excerpts, ["doc_id", "chain"]).drop("chain")
