"""Infer a wrapper for each host from all of its pages and use it to extract the main text.

Each page is parsed once into a shape and text blocks. Spark aggregates page statistics by shape, which usually
reduces a large host to a few shapes. These are merged by a tree reduction over small groups, which depends only on
the shapes and not on partitioning. Pages are only ever joined to the article mask for their shape.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfrank.llm.batches import map_texts
from shelfrank.llm.columns import pack_row, text_or_empty, unpack_row
from shelfrank.llm.extraction.expressions import dump, load
from shelfrank.llm.extraction.markup import parse_page
from shelfrank.llm.extraction.regions import compute_article_mask
from shelfrank.operators.joins import join_lookup
from shelfrank.sources.scratch import materialize

# Approximate number of expressions aligned per group, either with each other or with one copy of their wrapper.
MERGE_FAN_IN = 256

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_STATS_TYPE = pa.struct(
    dict.fromkeys(("count", "chars", "link_chars", "constant"), pa.int64())
)
_PARSED_PAGE_TYPE = pa.struct(
    {
        "shape": pa.string(),
        "figures": pa.list_(_STATS_TYPE),
        "blocks": pa.list_(pa.string()),
        "slots": pa.list_(pa.int32()),
    }
)


def _parse_html(html: str) -> tuple:
    page, blocks = parse_page(html)
    terms, slots = page.walk(), [0] * len(blocks)
    for term_index, term in enumerate(terms):
        for block_index in term.blocks:
            slots[block_index] = term_index
    stats = [(term.count, term.chars, term.link_chars, term.constant) for term in terms]
    return dump(page, with_figures=False), stats, blocks, slots


def _parse_pages(pages: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Parse each page into ``host``, ``shape``, term statistics (``figures``), text ``blocks`` and their ``slots``."""

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_parse_html, html_batch.to_pylist())), _PARSED_PAGE_TYPE
        )

    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    parsed = pages.select(
        *passthrough_cols,
        host,
        map_texts(
            parse_batch, "html", from_arrow_type(_PARSED_PAGE_TYPE).simpleString()
        ).alias("page")
    )
    shape_id = F.unhex(F.md5(F.concat_ws(" ", "host", "page.shape"))).alias("shape_id")
    return materialize(parsed.select("*", "page.*", shape_id).drop("page"))


def _attach_stats(shapes: pa.Array, figures: pa.Array, pages: pa.Array) -> pa.Array:
    def populate_shape(serialized: str, rows: list[dict], distinct_pages: int) -> str:
        shape = load(serialized)
        for term, row in zip(shape.walk(), rows):
            term.count, term.chars, term.link_chars, term.constant = (
                row[field.name] for field in _STATS_TYPE
            )
            term.pages = distinct_pages
        return dump(shape)

    return pa.array(
        [
            populate_shape(*(value.as_py() for value in row))
            for row in zip(shapes, figures, pages)
        ],
        pa.string(),
    )


def _aggregate_shapes(parsed: DataFrame) -> DataFrame:
    """Return one ``expression`` per host and shape, with aggregated term statistics and a distinct page count."""
    terms = parsed.select(
        "shape_id", F.posexplode("figures").alias("place", "term")
    ).select("*", "term.*")
    sums = [F.sum(name).alias(name) for name in ("count", "chars", "link_chars")]
    constant = F.when(F.min("constant") == F.max("constant"), F.min("constant")).alias(
        "constant"
    )
    term_stats = terms.groupBy("shape_id", "place").agg(
        F.struct("place", *sums, constant).alias("term")
    )
    shape_stats = term_stats.groupBy("shape_id").agg(
        F.sort_array(F.collect_list("term")).alias("figures")
    )
    content_hash = F.unhex(F.md5(F.array_join("blocks", "\n")))
    page_counts = parsed.groupBy("shape_id").agg(
        F.count_distinct(content_hash).alias("pages")
    )
    shapes = (
        parsed.select("shape_id", "host", "shape")
        .distinct()
        .join(shape_stats, "shape_id")
        .join(page_counts, "shape_id")
    )
    expression = F.arrow_udf(_attach_stats, "string")("shape", "figures", "pages")
    return materialize(
        shapes.select("shape_id", "host", expression.alias("expression"))
    )


def _merge_expressions(group: pa.Table) -> pa.Table:
    """Merge a group's expressions in descending order of frequency."""
    first, *rest = sorted(
        group["expression"].to_pylist(),
        key=lambda serialized: (-load(serialized).count, serialized),
    )
    wrapper = load(first)
    for serialized in rest:
        wrapper.absorb(load(serialized))
    return pa.table(
        {
            "host": group["host"][:1],
            "branch": group["branch"][:1],
            "expression": [dump(wrapper)],
        }
    )


def _induce_wrappers(shapes: DataFrame) -> DataFrame:
    """Induce one ``wrapper`` per host. Pages without a host are skipped, as they share no template."""
    shapes = shapes.where("host != ''")
    num_branches = shapes.groupBy("host").count().agg(F.max("count")).first()[0] or 1
    merged = shapes.select(
        "host",
        F.pmod(F.xxhash64("shape_id"), F.lit(num_branches)).alias("branch"),
        "expression",
    )
    while True:
        num_branches = -(-num_branches // MERGE_FAN_IN)
        groups = merged.withColumn("branch", F.col("branch") % num_branches).groupBy(
            "host", "branch"
        )
        merged = groups.applyInArrow(
            _merge_expressions, "host string, branch long, expression string"
        )
        if num_branches == 1:
            return merged.select("host", F.col("expression").alias("wrapper"))


def _batch_shapes_by_host(shapes: DataFrame) -> DataFrame:
    """Batch each host's ``shapes`` to avoid a copy of the wrapper per shape, as its size grows with the shape count."""
    with_counts = join_lookup(shapes, shapes.groupBy("host").count(), "host")
    bucket = F.pmod(
        F.xxhash64("shape_id"), F.ceil(F.col("count") / MERGE_FAN_IN)
    ).alias("bundle")
    return with_counts.groupBy("host", bucket).agg(
        F.collect_list(F.struct("shape_id", "expression")).alias("shapes")
    )


def _classify_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shapes, serialized_wrapper in zip(batch["shapes"], batch["wrapper"]):
            wrapper = (
                load(serialized_wrapper.as_py())
                if serialized_wrapper.is_valid
                else None
            )
            shape_ids, expressions = shapes.values.flatten()
            masks = [
                compute_article_mask(load(shape.as_py()), wrapper)
                for shape in expressions
            ]
            yield pa.record_batch(
                {
                    "shape_id": shape_ids,
                    "is_article": pa.array(masks, pa.list_(pa.bool_())),
                }
            )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with a human-readable ``wrapper``, such as ``<h1>{slot}</><p>{slot}</>+``."""

    def format_wrappers(wrappers: pa.Array) -> pa.Array:
        return pa.array(
            [str(load(wrapper.as_py())) for wrapper in wrappers], pa.string()
        )

    return _induce_wrappers(_aggregate_shapes(_parse_pages(pages))).withColumn(
        "wrapper", F.arrow_udf(format_wrappers, "string")("wrapper")
    )


def extract_main_text(pages: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Extract the article from each page's ``html`` into ``text`` and add its length as ``n_chars``.

    Blocks are joined with newlines in document order, and ``<br>`` ends a block. Null, empty or boilerplate-only HTML
    produces an empty string. If a page is the only one on its host, or its ``url`` has no host, extraction relies on
    its markup alone. Ties between equally weighted regions go to the first. Duplicate rows get the same result.
    Result columns replace input columns of the same name; empty input produces empty output.
    """
    parsed = _parse_pages(pages, pack_row(keep))
    shapes = _aggregate_shapes(parsed)
    with_wrappers = join_lookup(
        _batch_shapes_by_host(shapes),
        materialize(_induce_wrappers(shapes)),
        "host",
        "left",
    )
    masks = materialize(
        with_wrappers.mapInArrow(
            _classify_slots, "shape_id binary, is_article array<boolean>"
        )
    )
    article_blocks = F.filter(
        "blocks",
        lambda _, block_index: F.col("is_article")[F.col("slots")[block_index]],
    )
    extracted = join_lookup(parsed, masks, "shape_id").withColumn(
        "text", F.array_join(article_blocks, "\n")
    )
    return unpack_row(extracted, "text", F.length("text").cast("long").alias("n_chars"))
