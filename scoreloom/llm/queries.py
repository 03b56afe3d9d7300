"""Full-table queries for each corpus operator, with DuckDB reference SQL for the columns that SQL can express."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.capture_index import build_capture_index
from scoreloom.llm.jaccard_join import JaccardJoin
from scoreloom.llm.license_scan import scan_licenses
from scoreloom.llm.lm_scoring import LanguageModel
from scoreloom.llm.mixing import Mixture
from scoreloom.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    compute_quality_metrics,
)
from scoreloom.llm.sentence_pieces import encode_pieces
from scoreloom.llm.token_files import read_token_files, write_token_files
from scoreloom.llm.top_k import quantize_embeddings, top_k
from scoreloom.llm.url_filter import UrlRule, filter_urls
from scoreloom.llm.warc import read_archives, write_archives
from scoreloom.session import new_scratch_path
from scoreloom.sources.tables import stored, table_path

TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), budget=1.5, max_passes=2)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = _WORDS.format(text="text")
_LOWER_WORDS = _WORDS.format(text=_LOWER.format(text="text"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *[name for name in df.columns if name not in columns])


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize quality metrics for all documents, then evaluate the base and current policies against them."""
    metrics = stored(
        compute_quality_metrics(_read(spark, data_dir, "documents")), "quality-ledger"
    )
    evaluated = apply_policy(metrics).withColumn(
        "base_failed", ~BASE_POLICY.keeps(F.col("failure_bits"))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return _move_columns_first(evaluated, "doc_id", *metric_cols, "base_failed", "kept")


QUALITY_MEASUREMENTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_PLAIN_WORDS} AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (SELECT * FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity >= 85% on four-word shingles."""
    return JaccardJoin(words=4, percent=85).components(
        _read(spark, data_dir, "documents")
    )


JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE parts AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM parts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reach(doc_id, target) AS (
    SELECT doc_id, doc_id FROM parts UNION SELECT doc_id, other FROM reach JOIN links ON one = target)
SELECT doc_id, n AS n_shingles, min(target) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to range-coded token files, then read them back and summarize each decoded document."""
    output_dir = new_scratch_path(spark, "token-files")
    documents = _read(spark, data_dir, "documents")
    write_token_files(
        documents,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
        word_by_word=True,
    )
    return read_token_files(spark, output_dir, with_ids=False)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for license and rights statements."""
    return scan_licenses(_read(spark, data_dir, "documents")).drop("detections")


BASE_PHRASES_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce({_LOWER.format(text="text")}, '') AS body,
           regexp_extract_all(body, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM parts),
hits AS (
    SELECT doc_id, place,
           CASE WHEN word = 'cc' AND lead(word) OVER w = 'by' THEN 'cc-by'
                WHEN word = 'general' AND lead(word) OVER w = 'public' AND lead(word, 2) OVER w = 'license' THEN 'gpl'
                WHEN word = 'all' AND lead(word) OVER w = 'rights' AND lead(word, 2) OVER w = 'reserved' THEN 'reserved'
           END AS label
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM parts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = quantize_embeddings(_read(spark, data_dir, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and index the captures by URL and timestamp."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(_read(spark, data_dir, "pages"), archive_dir)
    capture_index = build_capture_index(read_archives(spark, archive_dir))
    return capture_index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
    )


REVISITS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS original
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
       original AS refers_to
FROM payloads
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recurrent language model on an 80% split, then score all documents."""
    documents = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return LanguageModel.fit(documents, held_out).score(documents, held_out)


UNIGRAM_SCORES_SQL = f"""
WITH RECURSIVE checksums(doc_id, bits_done, crc) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, bits_done + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (SELECT *, xor(crc, if(bits_done % 8 = 0, ascii((doc_id::VARCHAR)[bits_done // 8 + 1]), 0)) AS fed
          FROM checksums)
    WHERE bits_done < 8 * length(doc_id::VARCHAR)),
sides AS (SELECT doc_id, xor(arg_max(crc, bits_done), 4294967295) % 5 = 1 AS held_out FROM checksums GROUP BY doc_id),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, '')) AS token FROM documents JOIN sides USING (doc_id)),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.5e0) / (train_tokens + 0.5e0 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, falling back to the words in its host and path."""
    classified = filter_urls(_read(spark, data_dir, "pages"), URL_RULES)
    host_words = F.array_join("host_words", " ").alias("host_words")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability", host_words
    )


URL_RULES_SQL = f"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS authority,
           {_LOWER.format(text="authority")} AS host, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mixture."""
    return TRAINING_MIXTURE.plan(_read(spark, data_dir, "documents"))


SOURCE_TARGETS_SQL = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_PLAIN_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels(level) AS (
    SELECT 0e0
    UNION
    SELECT (1.5e0 * sum(source_size) - sum(if(level * weight > 2 * source_size, 2 * source_size, 0)))
           / sum(if(level * weight > 2 * source_size, 0, weight))
    FROM levels, sources GROUP BY level)
SELECT doc_id, size, source_size, least(2e0 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four best SentencePiece segmentations of each document and decode the best one back to text."""
    return encode_pieces(
        _read(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
