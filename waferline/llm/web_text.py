"""Main text extraction from web pages using wrappers (page templates) inferred per host.

Inference uses every page. Pages with the same structure are pre-aggregated before the shuffle.
Each host's distinct structures are then merged by tree aggregation over progressively fewer
buckets, so a skewed host with a third of all pages is still spread over many tasks. The merge order
depends only on the structures, not on partitioning.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    struct,
)

from waferline.llm import wrappers
from waferline.llm.articles import find_article_blocks
from waferline.llm.corpus import checkpoint_and_cleanup
from waferline.llm.crowds import salted_join
from waferline.llm.markup import parse_page
from waferline.llm.ragged import chunk_by_size
from waferline.llm.tasks import MAX_CHUNK_BYTES, make_chunked_udf, text_bytes
from waferline.llm.wrappers import Term, generalise

BROADCAST_WRAPPER_BYTES = 32 << 20

_MERGE_BUCKET_COUNTS = (2048, 32, 1)
_PARTIAL_WRAPPER_SCHEMA = "host string, place long, wrapper string"


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` for each ``host`` from pages with ``url`` and ``html`` columns.

    Use ``wrappers.from_json(text).expression()`` to inspect one. A wrapper retains every term from
    its host's pages, so it grows with the variety of their markup, and it must fit in one row.
    Pages without a host are skipped.
    """
    with_host_df = pages_df.select(_extract_host(), _clean_html()).filter(
        col("host") != ""
    )
    partials_df = with_host_df.mapInArrow(
        _aggregate_by_structure, _PARTIAL_WRAPPER_SCHEMA
    )
    for n_buckets in _MERGE_BUCKET_COUNTS:
        partials_df = _merge_partial_wrappers(partials_df, n_buckets)
    return partials_df.select("host", "wrapper")


def extract_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_WRAPPER_BYTES,
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with blocks joined by spaces.

    ``wrappers_df`` is the output of ``infer_wrappers``; by default it is inferred from ``pages_df``.
    Each page is aligned with its host's wrapper, so an exact match is not required. Pages without a
    wrapper or a usable URL are processed on their own. The text is empty if the HTML is null, empty
    or has no article. Pages are not truncated. There is one output row per input row, including
    duplicates, so empty input returns an empty DataFrame.

    Wrappers are broadcast if their total size is at most ``broadcast_bytes``. Otherwise a salted
    shuffle join spreads the pages of large hosts over many tasks, with the same result.
    """
    wrappers_df = (
        checkpoint_and_cleanup(infer_wrappers(pages_df))
        if wrappers_df is None
        else wrappers_df
    ).select("host", "wrapper")
    with_host_df = pages_df.select("page_id", "url", _extract_host(), _clean_html())
    (total_bytes,) = wrappers_df.agg(
        F.sum(octet_length(concat_ws("", "host", "wrapper")))
    ).first()
    if (total_bytes or 0) <= broadcast_bytes:
        joined_df = with_host_df.join(broadcast(wrappers_df), "host", "left")
    else:
        joined_df = salted_join(
            with_host_df, wrappers_df, "host", struct("page_id", "url"), "left"
        )
    extract_udf = make_chunked_udf(
        _extract_text, "string", lambda rows: text_bytes(rows.field("html"))
    )
    return joined_df.select(
        "page_id", "url", extract_udf(struct("html", "wrapper")).alias("text")
    )


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract("url", host_pattern, 1)).alias("host")


def _clean_html() -> Column:
    return make_valid_utf8(coalesce("html", lit(""))).alias("html")


def _aggregate_by_structure(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partial wrapper per host and structure hash (``place``) in each chunk of pages."""
    for batch in batches:
        for chunk in chunk_by_size(text_bytes(batch["html"]), MAX_CHUNK_BYTES):
            partials: dict[tuple[str, int], Term] = {}
            for host, html in zip(*batch[chunk].to_pydict().values(), strict=True):
                page, _ = parse_page(html, keep_blocks=False)
                key = host, xxhash.xxh3_64_intdigest(page.expression().encode()) >> 1
                partials[key] = (
                    generalise(partials[key], page) if key in partials else page
                )
            yield from _to_record_batches(
                (*key, wrapper) for key, wrapper in partials.items()
            )


def _merge_partial_wrappers(partials_df: DataFrame, n_buckets: int) -> DataFrame:
    """Merge partial wrappers into one per host and bucket, streaming them in ``place`` order."""

    def merge_buckets(rows: Iterator[dict]) -> Iterator[tuple[str, int, Term]]:
        for (host, bucket), bucket_rows in groupby(
            rows, lambda row: (row["host"], row["lane"])
        ):
            partials = (
                reduce(
                    generalise, (wrappers.from_json(row["wrapper"]) for row in group)
                )
                for _, group in groupby(bucket_rows, lambda row: row["place"])
            )
            wrapper = reduce(generalise, partials)
            yield host, bucket, (
                wrappers.finalize_wrapper(wrapper) if n_buckets == 1 else wrapper
            )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            merge_buckets(row for batch in batches for row in batch.to_pylist())
        )

    bucketed_df = partials_df.withColumn("lane", col("place") % n_buckets).repartition(
        "host", "lane"
    )
    return bucketed_df.sortWithinPartitions("host", "lane", "place").mapInArrow(
        merge_partition, _PARTIAL_WRAPPER_SCHEMA
    )


def _to_record_batches(
    partials: Iterator[tuple[str, int, Term]],
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for host, merge_key, wrapper in partials:
        rows.append(
            {"host": host, "place": merge_key, "wrapper": wrappers.to_json(wrapper)}
        )
        batch_bytes += len(rows[-1]["wrapper"])
        if batch_bytes >= MAX_CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _extract_text(rows: pa.StructArray) -> pa.Array:
    """Extract each page's article text. Wrappers can be large, so deserialise one at a time."""
    html_array, wrapper_array = rows.flatten()
    indices_by_wrapper: dict[str | None, list[int]] = {}
    for i, wrapper_json in enumerate(wrapper_array):
        indices_by_wrapper.setdefault(wrapper_json.as_py(), []).append(i)
    texts = [""] * len(rows)
    for wrapper_json, row_indices in indices_by_wrapper.items():
        wrapper = wrappers.from_json(wrapper_json) if wrapper_json else None
        for i in row_indices:
            page, blocks = parse_page(html_array[i].as_py(), keep_blocks=True)
            aligned_page = generalise(wrapper, page) if wrapper else page
            texts[i] = " ".join(
                blocks[block_index] for block_index in find_article_blocks(aligned_page)
            )
    return pa.array(texts, pa.string())
