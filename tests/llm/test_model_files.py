import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundwatch.llm import model_files, quality, queries
from fundwatch.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from fundwatch.llm.vector_codes import Codebooks
from tests.llm.corpora import make_corpus_df, generate_text
from tests.support.compare import collect_tuples


def write_input_tables(path, **tables):
    path.mkdir()
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    "entries",
    [
        np.arange(-6, 6).reshape(2, 3, 2),
        np.array([[[-(10**300), 1]]]),
        np.empty((4, 0, 0), np.int64),
    ],
)
def test_codebooks_round_trip_exactly_and_cannot_be_overwritten(
    spark, tmp_path, entries
):
    codebooks = Codebooks(entries, 7)
    path = str(tmp_path / "books.json")
    model_files.save(spark, codebooks, path)
    loaded = model_files.load(spark, Codebooks.from_record, path)
    assert (loaded.as_record(), loaded.entries.dtype) == (
        codebooks.as_record(),
        entries.dtype,
    )
    with pytest.raises(FileExistsError):
        model_files.save(spark, codebooks, path)


def test_rejects_codebooks_with_digest_mismatch():
    record = Codebooks(np.ones((1, 1, 2), np.int64), 0).as_record()
    with pytest.raises(ValueError, match="digest"):
        Codebooks.from_record(record | {"components": [1, 2]})


@pytest.mark.parametrize("rows", [0, 200])
def test_json_round_trip_preserves_forest_predictions(rows):
    features = np.random.default_rng(1).random((300, 2))
    forest = fit_forest(
        features[:rows],
        (features[:rows, 0] > 0.5).astype(float),
        [1, 0],
        BoostingConfig(trees=5),
    )
    loaded = Forest.from_record(
        json.loads(json.dumps(forest.as_record(), allow_nan=False))
    )
    assert loaded.threshold.tolist() == forest.threshold.tolist()
    assert (
        loaded.probabilities(features).tolist()
        == forest.probabilities(features).tolist()
    )


def test_encodes_new_batch_with_saved_codebooks(spark, tmp_path):
    codebooks = Codebooks(np.tile([[0], [1024]], (4, 1, 1)), 10)
    path = str(tmp_path / "books.json")
    model_files.save(spark, codebooks, path)
    batch_dir = write_input_tables(
        tmp_path / "in",
        embeddings={"vec_id": [7], "embedding": [[1.0, 0.0, 0.75, 0.5]], "label": [1]},
    )
    error = 256**2 + 512**2
    assert collect_tuples(queries.compressed_vectors(spark, batch_dir, path)) == [
        (7, "01000100", error, error, codebooks.digest())
    ]


def test_scores_unlabelled_batch_with_saved_forest(spark, tmp_path):
    ids = list(range(40))
    path = str(tmp_path / "trees.json")
    texts = [
        generate_text(n, 80) if n % 2 else generate_text(n, 80).upper() for n in ids
    ]
    labels = {"doc_id": ids, "quality": [n % 2 for n in ids]}
    train_dir = write_input_tables(
        tmp_path / "first", documents={"doc_id": ids, "text": texts}, labels=labels
    )
    queries.quality_verdicts(spark, train_dir, path)

    unseen_texts = [generate_text(91, 80), generate_text(92, 80).upper()]
    batch_dir = write_input_tables(
        tmp_path / "later", documents={"doc_id": [1, 2], "text": unseen_texts}
    )
    assert collect_tuples(
        queries.quality_verdicts(spark, batch_dir, path), "doc_id", "reason"
    ) == [(1, None), (2, "capitals")]
    incompatible_forest = replace(
        model_files.load(spark, Forest.from_record, path), feature_names=("length",)
    )
    with pytest.raises(ValueError, match="other features: length"):
        quality.assess_quality(make_corpus_df(spark, []), incompatible_forest)
