"""Run the operators with default settings on a directory containing ``documents``, ``labels`` and ``embeddings``.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. Where a
result or its deterministic columns can be expressed in SQL, a ``*_SQL`` constant holds the DuckDB reference query that
the tests compare against.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.rows import spread
from loadstone.llm import (
    bpe,
    exact_dedup,
    fill_in_middle,
    language_id,
    line_dedup,
    lm_scoring,
    manifest,
    near_dedup,
    neighbours,
    packing,
    quality,
    secret_scan,
    simhash,
)
from loadstone.llm.tasks import configure_arrow_batch_size
from loadstone.sources.datasets import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"
SEPARATOR_ID = 2


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_table(spark, data_dir, "documents"))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC32 of ``doc_id``, so splits are deterministic across runs and engines."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer(get_vocabulary_path(WORD_TOKENIZER, tokenizer_dir))
    return bpe.round_trip(_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


EXACT_DUPLICATES_SQL = r"""
WITH normal AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normal WINDOW copies AS (PARTITION BY text)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each chunk's position and a checksum of its token ids."""
    tokenizer = bpe.Tokenizer(get_vocabulary_path(BYTE_TOKENIZER, tokenizer_dir))
    chunks = packing.tokenize_and_chunk(
        _documents(spark, data_dir), tokenizer, SEPARATOR_ID
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = _table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.where(F.col("vec_id") % 100 == 0)
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train language identification on two thirds of the documents and predict the language of every document."""
    docs = _documents(spark, data_dir).withColumn("held_out", _in_fold(3, 1))
    vocabulary = language_id.read_vocabulary(
        get_vocabulary_path(MULTILINGUAL_PIECES, tokenizer_dir)
    )
    models = language_id.train(docs.where(~F.col("held_out")), vocabulary)
    return language_id.identify_languages(docs, models, keep=["doc_id", "held_out"])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts for the three base rules, a digest of those spans, and all of its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


UNIGRAM_SCORES_SQL = r"""
WITH folded AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token FROM folded
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents, then score every document with it and a unigram baseline."""
    scores = lm_scoring.score_corpus(
        _documents(spark, data_dir), learn=~_in_fold(10, 0)
    )
    held_out = (~F.col("learned")).alias("held_out")
    base_score = F.col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return near_dedup.near_duplicate_groups(
        _documents(spark, data_dir), near_dedup.Settings(words=2)
    )


REPEATED_LINES_REMOVED_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, line_no, line || chr(10) || lead(line, 1) OVER text || chr(10) || lead(line, 2) OVER text AS joined
    FROM lines WINDOW text AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT doc_id, line_no FROM windows WHERE regexp_matches(joined, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY joined ORDER BY doc_id, line_no) > 1
), covered AS (SELECT DISTINCT doc_id, unnest(range(line_no, line_no + 3)) AS line_no, true AS gone FROM later)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL),
                        CASE WHEN count(line) > 0 THEN '' END) AS text,
       count(line) AS n_lines, count(gone) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, line_no) GROUP BY doc_id
"""


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines seen earlier in the corpus, returning each text and its removal counts."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels of two thirds of the documents and score every document."""
    docs = _documents(spark, data_dir).select(
        "doc_id", "text", _in_fold(3, 1).alias("held_out")
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~_in_fold(3, 1))
        .select("doc_id", "quality")
    )
    model = quality.train(
        lookup(docs.where(~F.col("held_out")), labels, ["doc_id"], "inner"), "quality"
    )
    return quality.classify(docs, model, keep=["doc_id", "held_out"])


INFILLING_EXAMPLES_SQL = """
WITH seeded AS (SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS draws FROM documents),
drawn AS (
    SELECT doc_id, text, length(text) AS n, [('0x' || substr(draws, 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS h
    FROM seeded
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), sections AS (
    SELECT *, '<P>' || left(text, a) AS p, '<M>' || substr(text, a + 1, b - a) AS m, '<S>' || substr(text, b + 1) AS s
    FROM cut
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars, if(form = 'plain', NULL, b - a) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM sections
"""


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of texts and invert it, returning the split points and digests of both texts."""
    return fill_in_middle.round_trip_digests(_table(spark, data_dir, "documents"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with one Merkle tree per language and verify each document's inclusion proof."""
    return manifest.build_proof_report(_documents(spark, data_dir))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are within Hamming distance 2."""
    groups = simhash.fingerprint_groups(_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
