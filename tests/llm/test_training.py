from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.char_tagger import CharTagger
from ledgerloom.llm.training import SampleBound, load_model, minimise, save_model
from tests.llm.samples import documents, generate_text
from tests.support import make_df


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    records = [(n, generate_text(n, 5 if n % 40 else 2000)) for n in range(2000)]
    labels = make_df(
        "doc_id bigint, label int", *((n, int(n % 100 == 1)) for n in range(4000))
    )
    limits = SampleBound(rows=160, characters=16_000)
    sample, repartitioned_sample = (
        limits.draw(documents(records, num_partitions), labels)
        for num_partitions in (2, 5)
    )
    assert sample.to_pylist() == repartitioned_sample.to_pylist()
    label_counts = Counter(sample["label"].to_pylist())
    assert label_counts[1] == 20 and 140 < label_counts[0] <= 160
    assert sum(map(len, sample["text"].to_pylist())) <= 16_000


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.array([1, 30, 900.0])
    optimum = np.array([3, -2, 0.5])

    def compute_loss_and_gradient(point):
        return (scales * (point - optimum) ** 2).sum(), 2 * scales * (point - optimum)

    assert minimise(compute_loss_and_gradient, np.zeros(3), steps=50) == pytest.approx(
        optimum, abs=1e-3
    )


def test_model_save_and_load_round_trips_exactly(spark, tmp_path):
    model = CharTagger.untrained(5)
    save_model(spark, model, f"{tmp_path}/model")
    loaded_model = load_model(spark, CharTagger, f"{tmp_path}/model")
    for actual, expected in zip(loaded_model.parameters(), model.parameters()):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_rejects_limits_too_small_to_sample_any_rows():
    with pytest.raises(ValueError, match="draw nothing"):
        SampleBound(rows=10)
