"""Validate the sample corpus reports against brute-force results and held-out labels."""

from hashlib import sha256
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside.llm import queries
from quayside.llm.bpe import Vocabulary
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_jaccard_join import brute_force_components
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_suffix_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def table(data_root):
    return lambda name: pq.read_table(
        data_root / "sf0.01" / f"{name}.parquet"
    ).to_pydict()


@pytest.fixture(scope="module")
def texts(table):
    docs = table("documents")
    return [text for _, text in sorted(zip(docs["doc_id"], docs["text"]))]


@pytest.fixture(scope="module")
def report(spark, data_root):
    def run_query(query, schema_prefix):
        result_df = query(spark, str(data_root / "sf0.01"))
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        return sorted(result_df.collect())

    return run_query


def digest(parts, separator):
    return sha256(separator.join(map(str, parts)).encode()).hexdigest()


def test_shard_sizes_differ_by_at_most_one_row(report, texts):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint"
    rows = report(queries.shard_documents, f"{schema}, grown_shard int")
    assert [row[1:3] for row in rows] == [
        (len(t.encode()) + 1, crc32(t.encode())) for t in texts
    ]
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(n, 16) for n in range(1000)
    ]


def test_token_digests(report, texts):
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    encoded_texts = map(
        Vocabulary.load(queries.VOCABULARY_FILE).encoding().encode_ordinary, texts
    )
    expected = [
        (len(token_ids), digest(token_ids, " "), digest([text], ""))
        for token_ids, text in zip(encoded_texts, texts)
    ]
    assert [row[1:] for row in report(queries.tokenize_documents, schema)] == expected


def test_near_duplicates(report, texts):
    schema = "doc_id bigint, n_shingles bigint, component_id bigint"
    assert report(queries.near_duplicate_components, schema) == brute_force_components(
        texts
    )


def test_repeated_passages(report, texts):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for text, (spans, retained_bytes) in zip(texts, brute_force_dedup(texts, 200))
    ]
    assert [row[1:] for row in report(queries.repeated_passages, schema)] == expected


def test_benchmark_overlap(report, texts, table):
    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string"
    expected = [
        (
            n_words,
            n_matched,
            len(item_ids),
            digest(sorted(map(str, item_ids)), ","),
            n_matched > 0,
        )
        for n_words, _, n_matched, item_ids in brute_force_contamination(
            texts, zip(*table("benchmark").values())
        )
    ]
    assert [row[1:] for row in report(queries.benchmark_overlap, schema)] == expected


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_accuracy_on_held_out_data(report, table, query, label):
    rows = report(query, "doc_id bigint, held_out boolean, score double, predicted int")
    assert [row.held_out for row in rows] == [
        crc32(b"%d" % n) % 3 == 1 for n in range(1000)
    ]
    labels = zip(table("labels")["doc_id"], table("labels")[label])
    assert (
        np.mean(
            [
                rows[n].predicted == expected
                for n, expected in labels
                if rows[n].held_out
            ]
        )
        > 0.95
    )


def test_language_id_accuracy_on_held_out_data(report, table):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = report(queries.document_languages, schema)
    assert [row.held_out for row in rows] == [
        crc32(b"%d" % n) % 4 == 2 for n in range(1000)
    ]
    labels = zip(table("documents")["doc_id"], table("documents")["lang"])
    assert (
        np.mean([rows[n].lang_pred == lang for n, lang in labels if rows[n].held_out])
        > 0.95
    )


def test_similar_embeddings_meet_recall_threshold(report, table):
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    rows = report(queries.similar_embeddings, schema)
    assert [row[:2] for row in rows] == list(product(range(0, 500, 50), range(1, 6)))
    assert compute_recall(rows, np.array(table("embeddings")["embedding"])) >= 0.9
