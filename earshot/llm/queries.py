"""Entry points that run each operator with its production settings, given ``(spark, folder)``.

``folder`` contains the tables listed in ``earshot.llm.documents.Corpus``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from earshot.llm import html_extraction, packing, token_files, toxicity, url_filter
from earshot.llm.count_tree import SimilaritySettings
from earshot.llm.documents import Corpus
from earshot.llm.fingerprints import fingerprint_documents
from earshot.llm.jaccard_join import jaccard_components
from earshot.llm.line_dedup import dedup_lines
from earshot.llm.mixing import assign_cyclic_weights, mix_sources
from earshot.llm.search import InvertedIndex, search
from earshot.llm.tokens import Encoder
from earshot.llm.url_filter import Rule
from earshot.sources.workspace import new_output_path

# Allow and block rules for the crawl, by host and path prefix.
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to a URL word classifier.

    The classifier learns co-occurring words from hosts whose names contain a blocked topic.
    """
    pages = Corpus(spark, folder).pages()
    urls = pages.select("page_id", "url")
    words = url_filter.url_words(urls, url_filter.unigram_model(pages))
    model = url_filter.NaiveBayes.fit(url_filter.label_by_topic(urls, words), words)
    return url_filter.classify_urls(urls, words, model, URL_RULES).drop("url")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicate lines, which match an earlier line in at least 80% of their words."""
    return dedup_lines(Corpus(spark, folder).documents().select("doc_id", "text"))


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 90% on 3-word shingles."""
    components = jaccard_components(
        Corpus(spark, folder).documents(), SimilaritySettings(width=3, percent=90)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = html_extraction.extract_main_text(Corpus(spark, folder).pages())
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix with source weights 1, 2, 3."""
    docs = Corpus(spark, folder).documents()
    usage = mix_sources(docs, assign_cyclic_weights(docs)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 128-byte fingerprint of each document for similarity estimation."""
    return fingerprint_documents(Corpus(spark, folder).documents()).select(
        "doc_id", "fingerprint"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on 75% of the labels, holding out the rest for evaluation."""
    corpus = Corpus(spark, folder)
    return toxicity.fit_toxicity(
        corpus.documents(), corpus.labels().filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = Corpus(spark, folder).documents()
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def orc_token_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus's token ids to ORC files and return per-document checksums of the output."""
    output = output or new_output_path(spark, "tokens")
    token_files.write_token_files(
        Corpus(spark, folder).documents(), output, Encoder.byte_bpe()
    )
    return token_files.checksum_token_files(spark, output)


def bm25_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches, using the full text of every 20th document as a query."""
    docs = Corpus(spark, folder).documents()
    queries = docs.filter(col("doc_id") % 20 == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return search(queries, InvertedIndex.build(docs))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document piece to a position in a 2,048-token training sequence."""
    docs = Corpus(spark, folder).documents()
    return packing.pack_documents(docs, Encoder.byte_bpe(), with_tokens=False)
