"""Predefined corpus jobs over a data directory, each called as ``job(spark, data_dir)``.

They read ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality)``,
``embeddings(vec_id, embedding)``, ``pages(page_id, url)`` and ``benchmark(item_id, text)``, and
report on every row. Where a result can be expressed in DuckDB SQL, a reference query follows the
job, without any of the job's hashing, sketches or indexes.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.llm.importance import (
    HashedNgramFeatures,
    fit_importance,
    resample,
    add_importance_weights,
)
from coterie.llm.languages import fit_language_model, identify_languages
from coterie.llm.lexical_search import Bm25, index_documents, rank_documents
from coterie.llm.license_signatures import MENTION
from coterie.llm.licenses import scan_licenses
from coterie.llm.line_frequency import remove_frequent_lines
from coterie.llm.minhash import MinHash
from coterie.llm.mixing import (
    plan_copies,
    repetition_rates,
    source_sizes,
    select_best_draws,
)
from coterie.llm.near_duplicates import near_duplicate_groups
from coterie.llm.nearest_neighbors import nearest_neighbors
from coterie.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from coterie.llm.repeated_passages import remove_repeated_passages
from coterie.llm.segmentation import encode
from coterie.llm.text import WHITESPACE_PATTERN, WORD_PATTERN, word_count, words
from coterie.llm.text_statistics import SYMBOL_PATTERN, text_statistics
from coterie.llm.token_counts import count_tokens
from coterie.llm.token_files import ByteBpe, write_token_files
from coterie.llm.url_filter import ALLOW, BLOCK, LOW_VALUE_RULES, filter_urls, site_rule
from coterie.operators.ordering import with_rank
from coterie.scratch import new_scratch_path, temporary_tables
from coterie.sources.tables import read_table

MIN_QUALITY = 0.3
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
SOURCE_WEIGHTS = (5, 2, 1)
SITE_RULES = (
    site_rule(ALLOW, "com"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)

_SPLIT_CTE = f"""
split AS (SELECT doc_id, source, coalesce(text, '') AS body,
                 regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents)"""

# Flags each word covered by a ``width``-word window that occurs more than once within ``scope``.
_COVERAGE_CTE = """
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER run = {width}, md5(string_agg(word, ' ') OVER run), NULL) AS passage
    FROM placed
    WINDOW run AS (PARTITION BY doc_id ORDER BY place
                   ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING)),
starts AS (SELECT *, count(passage) OVER (PARTITION BY {scope}) > 1 AS recurs FROM windows),
coverage AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place
                                    ROWS {width} - 1 PRECEDING) AS covered
    FROM starts)"""


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_classifier(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return fit_quality_model(documents, labels.selectExpr("doc_id", "quality AS label"))


def default_repetition_rates(documents: DataFrame) -> DataFrame:
    """Compute rates, assigning ``SOURCE_WEIGHTS`` round-robin by source name (nulls last)."""
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("rank") % len(SOURCE_WEIGHTS)]
    with temporary_tables() as persist_result:
        ranked = with_rank(
            source_sizes(documents), "rank", [F.asc_nulls_last("source")]
        )
        rates = repetition_rates(
            ranked.withColumn("weight", weight), budget=1.0, max_rate=3.0
        )
        return persist_result(select_best_draws(documents, rates))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag the held-out rows so that accuracy can be measured."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(
        documents, train_quality_classifier(documents, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        F.size("attention").alias("n_passages"),
        F.array_max("attention").alias("top_attention"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, repetitive, or mostly their source's boilerplate."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "counts", text_statistics()
    )
    cleaned = remove_frequent_lines(documents, host="source")
    stats = cleaned.select(
        "doc_id", "counts.*", "depleted", "removed_lines", "n_removed_words"
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    return stats.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


QUALITY_RULE_VERDICTS_SQL = f"""
WITH {_SPLIT_CTE}, {_COVERAGE_CTE.format(width=8, scope="doc_id, passage")},
lines AS (
    SELECT doc_id, source, raw, len(regexp_extract_all(raw, '{WORD_PATTERN}')) AS size,
           trim(regexp_replace(regexp_replace(lower(raw), '[0-9]+', '0', 'g'),
                               '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS line
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS raw FROM split)
    WHERE regexp_matches(raw, '{WORD_PATTERN}')),
hosts AS (SELECT source AS host, count(*) AS hosted FROM split GROUP BY source),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line) AS holders,
           holders > 50 OR (holders >= 5 AND 10 * holders > hosted) AS frequent
    FROM lines JOIN hosts ON source IS NOT DISTINCT FROM host),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT raw) AS echoes, count(*) FILTER (frequent) AS cut,
           sum(size) FILTER (frequent) AS lost
    FROM judged GROUP BY doc_id),
by_word AS (SELECT doc_id, count(*) AS repeated FROM coverage WHERE covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '{WHITESPACE_PATTERN}', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '{SYMBOL_PATTERN}')) AS n_symbols,
       coalesce(echoes, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words
           AS base_failed,
       NOT base_failed AND coalesce(n_words - lost >= greatest(10, 0.3 * n_words), true) AS kept,
       coalesce(cut, 0) AS n_removed_lines, coalesce(lost, 0)::BIGINT AS n_removed_words
FROM split LEFT JOIN by_line USING (doc_id) LEFT JOIN by_word USING (doc_id)
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of 3-word shingles and keep one per cluster."""
    documents = read_table(spark, data_dir, "documents")
    grouped = near_duplicate_groups(documents, MinHash(shingle_words=3, percent=85))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_SPLIT_CTE},
placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, len(words) AS n_words,
           translate(unnest(words), '{ascii_uppercase}', '{ascii_lowercase}') AS word
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(1, n_words - 2)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, dst FROM reach JOIN links ON src = other)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbors, excluding self, of each embedding with id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.selectExpr("vec_id AS id", "embedding AS vector")
    neighbors = nearest_neighbors(
        vectors, vectors.filter("id % 50 = 0"), k=5, skip_own_id=True
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages and return a hash of each document's remaining words."""
    documents = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(documents, window_words=35).select(
        "doc_id",
        word_count("text").alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", words("clean_text")), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH {_SPLIT_CTE}, {_COVERAGE_CTE.format(width=35, scope="passage")}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), ''))
           AS kept_sha256
FROM split LEFT JOIN coverage USING (doc_id) GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``, falling back to a low-value ``pattern``."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES + LOW_VALUE_RULES
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return verdicts.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


URL_VERDICTS_SQL = f"""
WITH sites(name, action) AS (VALUES {", ".join(f"('{r.name}', '{r.action}')" for r in SITE_RULES)}),
patterns(name, regex) AS (
    VALUES {", ".join(f"('{rule.name}', '{rule.regex}')" for rule in LOW_VALUE_RULES)}),
parsed AS (
    SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)',
                                          ['host', 'path', 'query']))
    FROM pages),
addresses AS (
    SELECT * REPLACE (translate(host, '{ascii_uppercase}', '{ascii_lowercase}') AS host)
    FROM parsed),
by_site AS (
    SELECT page_id, arg_max(name, length(name)) AS rule, arg_max(action, length(name)) AS action
    FROM addresses JOIN sites
      ON ends_with('.' || host, '.' || split_part(name, '/', 1))
     AND starts_with(path, name[instr(name, '/'):])
    GROUP BY page_id),
by_pattern AS (
    SELECT page_id, arg_max(name, (length(name), name)) AS pattern
    FROM addresses ANTI JOIN by_site USING (page_id)
    JOIN patterns ON regexp_matches(host || path || query, replace(regex, '(?>', '(?:'))
    GROUP BY page_id)
SELECT page_id, host, path, rule,
       coalesce(action, if(pattern IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict, pattern
FROM addresses LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""


def document_token_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the documents as flat token files and count tokens per document in those files."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = ByteBpe.read()
    manifest = write_token_files(
        documents, output or new_scratch_path(spark, "tokens"), tokenizer
    )
    counts = count_tokens(
        manifest.select("path", "length"), tokenizer.separator, tokenizer.dtype
    )
    joined = counts.join(manifest, ["path", "number"], "full")
    return joined.select("doc_id", "n_tokens", "terminated")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the default source mix."""
    documents = read_table(spark, data_dir, "documents")
    with_sizes = documents.withColumn("size", word_count("text"))
    return plan_copies(with_sizes, default_repetition_rates(documents)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four best segmentations of each text and whether its encoding round-trips."""
    return encode(read_table(spark, data_dir, "documents"), n_best=4).select(
        "doc_id",
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_tokens"),
        "ids",
        "score",
        "alternatives",
        "round_trip",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses in each text. Plain mentions are the baseline and are always included."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    mentions = F.filter(
        "detections", lambda detection: detection["priority"] == MENTION
    )

    def format_labels(labels: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(labels)))

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["first_word"]).cast("long").alias("first_word"),
        F.array_max(mentions["first_word"]).cast("long").alias("last_word"),
        format_labels(mentions["label"]).alias("base_labels"),
        format_labels(F.concat(mentions["label"], "licenses")).alias("labels"),
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language and spans, holding out 25% of the ids from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10% of documents by importance resampling toward the benchmark's word distribution."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    model = fit_importance(
        documents, benchmark, HashedNgramFeatures(max_words=1, buckets=10_000)
    )
    weighted = add_importance_weights(documents, model).select(
        "doc_id", "n_words", "n_features", "weight"
    )
    return resample(weighted, percent=10, min_words=20, seed=2024).drop("n_words")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 50 documents per benchmark item by BM25, as contamination candidates."""
    index = index_documents(read_table(spark, data_dir, "documents"))
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    ranked = rank_documents(
        index, queries, k=50, scoring=Bm25(k1_tenths=20, b_percent=50)
    )
    return ranked.withColumnRenamed("query_id", "item_id")


_TERMS_SQL = rf"""
unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                          '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'))"""

BENCHMARK_MATCHES_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY doc_id, term),
lengths AS (
    SELECT doc_id, 50 + 50 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM postings GROUP BY doc_id),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2)
                                 / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term),
asked AS (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
