"""Predefined queries over a folder with the tables ``documents``, ``labels``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.llm.columns import KEY, KEY_SQL
from snowtrawl.llm.decontamination import with_contamination
from snowtrawl.llm.harmonic_packing import pack_harmonic
from snowtrawl.llm.jaccard_join import jaccard_groups
from snowtrawl.llm.language_model import train_language_model, with_subwords
from snowtrawl.llm.line_dedup import remove_repeated_chunks
from snowtrawl.llm.quality import fit_bands, with_quality
from snowtrawl.llm.simhash import near_duplicate_groups
from snowtrawl.llm.source_divergence import compute_source_divergence
from snowtrawl.llm.tasks import repartition_if_small
from snowtrawl.llm.token_counts import read_pieces, with_token_counts
from snowtrawl.llm.token_shards import read_segments, write_token_shards
from snowtrawl.llm.toxicity import train_toxicity_model
from snowtrawl.llm.unigram import unigram_scores
from snowtrawl.llm.url_filter import with_url_verdicts
from snowtrawl.plans.scratch import ScratchDir, materialise, scratch_path
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.table import Table

# (verdict, host, path)
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Example blocklist of tracking, adult, gambling and spam sites.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)

_RULE_ROWS = f"VALUES {', '.join(map(repr, URL_RULES))}"
_DOMAIN_ROWS = f"VALUES {', '.join(f'({domain!r})' for domain in BLOCKED_DOMAINS)}"


def read_parquet_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read all columns of ``<table_name>.parquet``."""
    return Landed(spark, folder).read(Table(table_name))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    )


def _holdout_condition(num_folds: int) -> str:
    """Return a SQL expression that flags the holdout fold. Rows with a null id are never held out."""
    return f"crc32(string(doc_id)) % {num_folds} <=> 2 AS held_out"


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count words and greedy word pieces per document, to estimate a token budget without tokenizing the corpus."""
    return with_token_counts(_read_documents(spark, folder), read_pieces()).drop("text")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(_read_documents(spark, folder))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels of three out of four folds."""
    documents = _read_documents(spark, folder)
    labels = read_parquet_table(spark, folder, "labels").selectExpr(
        "doc_id", "toxic", _holdout_condition(4)
    )
    model = train_toxicity_model(documents, labels.filter("NOT held_out"))
    return model.score(documents).selectExpr(
        "doc_id", _holdout_condition(4), "score", "predicted"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's word and compression metrics, and check it against bands fitted to the corpus."""
    documents = _read_documents(spark, folder)
    return with_quality(documents, fit_bands(documents)).drop("text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and attention models trained on six of seven folds."""
    documents = _read_documents(spark, folder).selectExpr("*", _holdout_condition(7))
    baseline = unigram_scores(documents, documents.filter("NOT held_out"))
    with ScratchDir(spark, "subwords") as scratch:
        subwords = with_subwords(documents).selectExpr(
            *KEY_SQL, "doc_id", "held_out", "subwords"
        )
        # Skip compression: token ids compress poorly and are read in every training phase.
        encoded = scratch.keep(subwords, compression="uncompressed")
        model = train_language_model(encoded.filter("NOT held_out"))
        scores = materialise(model.score(encoded).drop("subwords"), "model-scores")
    return scores.join(baseline, KEY).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def harmonic_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and token id checksum."""
    return pack_harmonic(_read_documents(spark, folder)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, folder))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each page as allowed or blocked using ``URL_RULES``, falling back to ``BLOCKED_DOMAINS``."""
    pages = read_parquet_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.sql(_RULE_ROWS).toDF("verdict", "host", "path")
    domains = spark.sql(_DOMAIN_ROWS).toDF("host")
    verdicts = with_url_verdicts(pages, rules, domains)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_domain"
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS ({_RULE_ROWS}), domains(host) AS ({_DOMAIN_ROWS}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
matches AS (
    SELECT *,
           (SELECT arg_max(r, length(r.host || r.path)) FROM rules r
            WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS best,
           (SELECT min(d.host) FROM domains d WHERE ends_with('.' || p.host, '.' || d.host)) AS blocked_domain
    FROM parts p)
SELECT page_id, host, path, best.host || best.path AS rule,
       coalesce(best.verdict, if(blocked_domain IS NULL, 'allow', 'block')) AS verdict, blocked_domain
FROM matches
"""


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token matrices, and list each segment with a checksum of its stored ids."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(_read_documents(spark, folder), path)
    return read_segments(spark, path).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = with_contamination(
        _read_documents(spark, folder), read_parquet_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(spans)) AS n_spans",
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count, number of matches at Jaccard similarity >= 0.8, and group."""
    return jaccard_groups(_read_documents(spark, folder))


_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NGRAM_JACCARD_JOIN_SQL = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place, len(found) AS nr_words
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS found FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(nr_words - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id)
SELECT doc_id, n_shingles, (SELECT min(origin) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes s
"""


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return vocabulary distances between sources of the same language, and each source's top 50 distinctive terms."""
    return compute_source_divergence(
        repartition_if_small(
            read_parquet_table(spark, folder, "documents").select(
                "lang", "source", "text"
            )
        )
    )


SOURCE_DIVERGENCE_AUDIT_SQL = rf"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents),
uses AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
kept AS (SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, in_lang, count(doc_id) AS in_source
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS (
    SELECT *, 1 + 1000000000 * (in_source + 5)::HUGEINT // sum(in_source + 5) OVER own AS p,
           1 + 1000000000 * (in_lang + 5)::HUGEINT // sum(in_lang + 5) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS distance
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE item <> source
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE in_source > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
