"""k-means for several k and their silhouettes against plain versions, on points made up for the tests."""

import numpy as np
import pytest

from quarry.operators import grouping
from quarry.plans import modeling


def frame(spark, points):
    return spark.createDataFrame([tuple(map(float, p)) for p in points], "x double, y double")


def plain_silhouette(points, label):
    away = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    means = np.stack([away[:, label == c].sum(axis=1) / (label == c).sum() for c in range(label.max() + 1)], axis=1)
    sizes = np.bincount(label)[label]
    own = means[np.arange(len(points)), label] * sizes / np.maximum(sizes - 1, 1)
    means[np.arange(len(points)), label] = np.inf
    other = means.min(axis=1)
    return np.where(sizes > 1, (other - own) / np.maximum(other, own), 0).mean()


@pytest.mark.parametrize("groups, cells", [(2, 8_192), (3, 800), (6, 800)])
def test_planted_groups_are_found(spark, groups, cells):
    pick = np.random.default_rng(groups)
    centres = np.array([[i * 1000, (i * i % 7) * 900] for i in range(groups)])
    points = np.round(centres[pick.integers(0, groups, 1500)] + pick.normal(size=(1500, 2)) * 90)
    points[0] = (90_000, 5)  # a lone point far away
    found, sizes = grouping.fit_all(frame(spark, points), [2, 3, 4, 5, 6, 7, 8])
    values = grouping.silhouettes(frame(spark, points), found, cells)
    for k, own in found.items():
        label = ((points[:, None] - own) ** 2).sum(axis=2).argmin(axis=1)
        assert np.bincount(label, minlength=k).tolist() == sizes[k].tolist() and sizes[k].min() > 0
        assert all(np.allclose(points[label == c].mean(axis=0), own[c]) for c in range(k))
        assert abs(values[k] - plain_silhouette(points, label)) < 0.01
    if groups > 2:
        without = np.delete(points, 0, axis=0)
        again = grouping.silhouettes(frame(spark, without), grouping.fit_all(frame(spark, without), [2, 3, 4, 5, 6, 7, 8])[0])
        assert max(again, key=again.get) == groups


def test_applicants_and_few_points(spark, sf_small):
    rows = modeling.choose_cluster_count(spark, sf_small).collect()
    assert len(rows) == sum(range(2, 10)) and len({r.k for r in rows if r.best}) == 1
    found, _ = grouping.fit_all(frame(spark, [(1, 1), (1, 1), (2, 2)]), [2, 3])
    assert list(found) == [2] and grouping.fit_all(frame(spark, [(1, 1)]), [2]) == ({}, {})


def test_few_steps_read_all_points(spark, monkeypatch):
    pick, read, step = np.random.default_rng(5), [], grouping._step
    points = pick.normal(size=(20_000, 2)) * 1000

    def counted(rows, *rest):
        read.append(rows.count())
        return step(rows, *rest)

    monkeypatch.setattr(grouping, "_step", counted)
    found, _ = grouping.fit_all(frame(spark, points), [7])
    label = ((points[:, None] - found[7]) ** 2).sum(axis=2).argmin(axis=1)
    assert all(np.allclose(points[label == c].mean(axis=0), found[7][c]) for c in range(7))
    assert len(read) > 4 and sum(n == len(points) for n in read) < len(read) / 2
