"""Extract the main text of web pages using wrapper induction on pages from the same host.

Pages are aligned in batches of a few dozen per host (``wrappers``); a large host has many batches.
The texts in the aligned slots are counted across the whole host to infer its template. The template
is then removed from the same batches, and the article is extracted from the slots that vary
(``main_region``).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from earshot.llm.batches import Batches, map_batches, slice_text_batches
from earshot.llm.expressions import extract_host
from earshot.llm.main_region import article_blocks
from earshot.llm.page_tree import Page, parse_page
from earshot.llm.wrappers import (
    TEMPLATE_THRESHOLDS,
    ARTICLE_TEMPLATE_THRESHOLDS,
    compute_block_signatures,
    remove_template,
)
from earshot.operators.joins import join_lookup
from earshot.sources.workspace import materialize, materialized

MAX_BATCH_PAGES = 32
# Flush a page batch early once it reaches this many characters of HTML.
_MAX_BATCH_CHARACTERS = 2**24
# Salt at most this many of the largest hosts. The rest are too small a share to cause skew.
_MAX_SALTED_HOSTS = 100_000

_EXTRACTED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
_HASH_LIST_TYPE = pa.list_(pa.int64())
_PAGE_SIGNATURE_SCHEMA = pa.schema(
    {"site": pa.int64(), "page": pa.int64(), "filling": pa.int64()}
    | dict.fromkeys(("outside", "inside", "passages", "lengths"), _HASH_LIST_TYPE)
)


def _extract_article_text(page: Page) -> str:
    return "\n".join(block.text for block in article_blocks(page))


def extract_host_articles(htmls: list[str | None]) -> list[str]:
    """Extract each page's article, one line per block, for a host that fits in memory."""
    pages = [parse_page(html or "") for html in htmls]
    articles = list(map(_extract_article_text, remove_template(pages)))
    # Pages that differ only in boilerplate are duplicates, so no template can be inferred.
    return articles if any(articles) else list(map(_extract_article_text, pages))


def _iter_page_batches(batches: Batches, most_pages: int) -> Iterator[list[dict]]:
    """Yield size-bounded lists of consecutive rows with the same host and salt."""
    page_batch, key, char_count = [], None, 0
    for batch in slice_text_batches(batches, "html"):
        for row in batch.to_pylist():
            is_same_group = row["host"] and key == (row["host"], row["salt"])
            has_capacity = (
                len(page_batch) < most_pages and char_count < _MAX_BATCH_CHARACTERS
            )
            if page_batch and not (is_same_group and has_capacity):
                yield page_batch
                page_batch, char_count = [], 0
            page_batch.append(row)
            key = (row["host"], row["salt"])
            char_count = char_count + len(row["html"] or "")
    if page_batch:
        yield page_batch


def _arrange_pages_for_batching(
    salted: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Repartition and sort pages for deterministic batching, joining ``templates`` if given."""
    partitioned = salted.repartition("host", "salt")
    if templates is not None:
        partitioned = partitioned.join(templates, ["host", "salt"], "left")
    return partitioned.sortWithinPartitions("salt", "host", "page")


def _strip_host_template(page_batch: list[dict]) -> list[Page]:
    """Parse a batch of pages and remove their host's template blocks."""
    pages = [parse_page(row["html"] or "") for row in page_batch]
    if not (template := set(page_batch[0]["template"] or ())):
        return pages
    return [
        Page(
            root,
            [
                block
                for block, sig in zip(blocks, signatures)
                if sig.key not in template
            ],
        )
        for (root, blocks), signatures in zip(pages, compute_block_signatures(pages))
    ]


@materialized
def _compute_page_signatures(salted: DataFrame, most_pages: int) -> DataFrame:
    """Compute a signature row for each page that has text.

    Each row holds the block keys ``outside`` and ``inside`` articles, and the article text hashes.
    """

    def iter_signature_rows(page_batch: list[dict]) -> Iterator[dict]:
        pages = [parse_page(row["html"] or "") for row in page_batch]
        for row, signatures in zip(page_batch, compute_block_signatures(pages)):
            article_signatures = [sig for sig in signatures if sig.in_article]
            if signatures:
                yield row | {
                    "filling": hash(
                        frozenset((sig.path, sig.text) for sig in signatures)
                    ),
                    "outside": list(
                        {sig.key for sig in signatures if not sig.in_article}
                    ),
                    "inside": list({sig.key for sig in article_signatures}),
                    "passages": [sig.text for sig in article_signatures],
                    "lengths": [sig.length for sig in article_signatures],
                }

    def compute_signatures(batches: Batches) -> Batches:
        for page_batch in _iter_page_batches(batches, most_pages):
            yield pa.RecordBatch.from_pylist(
                list(iter_signature_rows(page_batch)), _PAGE_SIGNATURE_SCHEMA
            )

    schema = ", ".join(
        f"{field.name} {'array<bigint>' if field.type == _HASH_LIST_TYPE else 'bigint'}"
        for field in _PAGE_SIGNATURE_SCHEMA
    )
    return map_batches(
        _arrange_pages_for_batching(salted).withColumn("site", xxhash64("host")),
        compute_signatures,
        schema,
    )


@materialized
def _copies(marked: DataFrame) -> DataFrame:
    """Return each ``page`` with over half of its article text on earlier pages of the same host."""
    passages = marked.select("site", "page", inline(arrays_zip("passages", "lengths")))
    passage_stats = passages.groupBy("site", "passages").agg(
        F.min("page").alias("first"), count("*").alias("n")
    )
    repeated = materialize(passage_stats.filter(col("n") > 1))
    duplicates = join_lookup(passages, repeated, ["site", "passages"]).filter(
        col("page") > col("first")
    )
    duplicate_lengths = duplicates.groupBy("page").agg(F.sum("lengths").alias("quoted"))
    total_lengths = passages.groupBy("page").agg(F.sum("lengths").alias("whole"))
    return (
        duplicate_lengths.join(total_lengths, "page")
        .filter(2 * col("quoted") > col("whole"))
        .select("page")
    )


@materialized
def _find_template_keys(salted: DataFrame, most_pages: int) -> DataFrame:
    """Return ``site, template`` with the keys on most of a host's pages. Duplicates count once."""
    signatures = _compute_page_signatures(salted, most_pages)
    originals = signatures.select("site", "filling", "page").join(
        _copies(signatures), "page", "left_anti"
    )
    unique_pages = materialize(
        originals.groupBy("site", "filling").agg(F.min("page").alias("page"))
    )
    unique_signatures = signatures.join(
        unique_pages, "page", "left_semi"
    ).dropDuplicates(["page"])
    keys_by_region = unique_signatures.select(
        "site", posexplode(array("outside", "inside")).alias("in", "keys")
    )
    keys = keys_by_region.select("site", "in", explode("keys").alias("key"))
    key_counts = keys.groupBy(*keys.columns).count().filter(col("count") > 1)
    page_counts = unique_pages.groupBy("site").agg(count("*").alias("pages"))
    outside_threshold, inside_threshold = (
        greatest(lit(min_pages), min_fraction * col("pages"))
        for min_fraction, min_pages in (
            TEMPLATE_THRESHOLDS,
            ARTICLE_TEMPLATE_THRESHOLDS,
        )
    )
    is_template = col("count") >= when(col("in") == 1, inside_threshold).otherwise(
        outside_threshold
    )
    template_keys = join_lookup(key_counts, page_counts, "site").filter(is_template)
    return template_keys.groupBy("site").agg(collect_list("key").alias("template"))


@materialized
def _infer_templates(salted: DataFrame, most_pages: int) -> DataFrame:
    """Return ``host, salt, template`` for hosts that still have an article after template removal.

    On other hosts the pages differ only in boilerplate. They are duplicates and yield no template.
    """

    def find_hosts_with_articles(batches: Batches) -> Batches:
        hosts = set()
        for page_batch in _iter_page_batches(batches, most_pages):
            needs_check = (
                page_batch[0]["template"] and page_batch[0]["host"] not in hosts
            )
            if needs_check and any(
                map(article_blocks, _strip_host_template(page_batch))
            ):
                hosts.add(page_batch[0]["host"])
        yield pa.record_batch({"host": pa.array(sorted(hosts), pa.string())})

    groups = (
        salted.select("host", "salt").distinct().withColumn("site", xxhash64("host"))
    )
    template_keys = _find_template_keys(salted, most_pages)
    templates = materialize(join_lookup(groups, template_keys, "site").drop("site"))
    if templates.isEmpty():
        return templates
    article_hosts = map_batches(
        _arrange_pages_for_batching(salted, templates),
        find_hosts_with_articles,
        "host string",
    )
    return join_lookup(templates, article_hosts.distinct(), "host", "left_semi")


def extract_main_text(
    pages: DataFrame, pages_per_batch: int = MAX_BATCH_PAGES
) -> DataFrame:
    """Return ``page_id, url, text`` for every row. The result is deterministic.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts
    and reader comments. It is empty if the HTML is null or has no article. A page that has no host,
    or is its host's only page, is processed without a template. Duplicate rows are all returned but
    count as one page, a null id stays null, and other columns are ignored. Pages are never
    truncated, regardless of length or depth. Empty input returns no rows.
    """

    def extract(batches: Batches) -> Batches:
        for page_batch in _iter_page_batches(batches, 2 * pages_per_batch):
            texts = map(_extract_article_text, _strip_host_template(page_batch))
            rows = [row | {"text": text} for row, text in zip(page_batch, texts)]
            yield pa.RecordBatch.from_pylist(rows, _EXTRACTED_SCHEMA)

    page_id = col("page_id").cast("bigint")
    host = extract_host(col("url")).alias("host")
    pages_with_host = pages.select(page_id, "url", "html", host)
    large_hosts = (
        pages_with_host.groupBy("host").count().filter(col("count") > pages_per_batch)
    )
    hosts_to_salt = broadcast(
        large_hosts.orderBy(desc("count"), "host").limit(_MAX_SALTED_HOSTS)
    )
    salt_hash = xxhash64("page_id", "url")
    salt = pmod(salt_hash, coalesce(ceil(col("count") / pages_per_batch), lit(1)))
    salted = (
        pages_with_host.join(hosts_to_salt, "host", "left")
        .withColumn("salt", salt)
        .drop("count")
    )
    salted = salted.withColumn("page", xxhash64("page_id", "url", "html"))
    ordered = _arrange_pages_for_batching(
        salted, _infer_templates(salted.filter(col("host") != ""), 2 * pages_per_batch)
    )
    return map_batches(ordered, extract, "page_id bigint, url string, text string")
