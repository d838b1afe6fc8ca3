"""Bootstrap intervals of made-up measurements, compared with a plain local bootstrap."""

import numpy as np
import pytest

from cellwise.operators.resampling import draws_of_part, platform_differences

SCHEMA = "platform string, metric string, value double"


def share_of_resamples(values, base, low, high, resamples=20_000):
    """Shares of plain resamples below low, up to low, above high, and from high on."""
    rnd = np.random.default_rng(11)
    means = [rnd.choice(v, (resamples, len(v))).mean(axis=1) for v in (values, base)]
    ratio = means[0][means[1] != 0] / means[1][means[1] != 0]
    return (ratio < low - 1e-9).mean(), (ratio <= low + 1e-9).mean(), (ratio > high + 1e-9).mean(), (ratio >= high - 1e-9).mean()


@pytest.mark.parametrize("part", [7, 16_384])
def test_intervals_agree_with_a_local_bootstrap(spark, part):
    rnd = np.random.default_rng(5)
    groups = {
        "native": rnd.normal(100, 10, 60).round(1), "alike": rnd.normal(100, 10, 40).round(1), "slow": rnd.normal(70, 10, 50).round(1),
        "wild": np.concatenate([rnd.normal(100, 5, 30), [9000.0]]), "few": np.array([90.0, 95.0, 130.0, 131.0]), "one": np.array([100.0]),
    }
    rows = [(name, "cpu", float(v)) for name, values in groups.items() for v in values]
    rows += [("slow", "cpu", None), ("slow", "no-baseline", 1.0), ("native", "zero", 0.0), ("slow", "zero", 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.platform: r for r in platform_differences(df, part=part).collect()}
    assert set(found) == set(groups) - {"native"}
    for name, r in found.items():
        assert r.ratio == pytest.approx(groups[name].mean() / groups["native"].mean())
        below, upto, above, onward = share_of_resamples(groups[name], groups["native"], r.ci_low, r.ci_high)
        assert below <= 0.06 and above <= 0.06 and upto >= 0.005 and onward >= 0.005
        assert r.differs == (not r.ci_low <= 1 <= r.ci_high)
    assert found["slow"].differs and not found["alike"].differs
    again = platform_differences(df.repartition(5), part=part).collect()
    assert {(r.platform, r.ci_low, r.ci_high) for r in again} == {(r.platform, r.ci_low, r.ci_high) for r in found.values()}


def test_equal_constant_groups_do_not_differ(spark):
    rows = [(p, "mem", 0.1) for p in ("native", "kvm") for _ in range(37)]
    found = platform_differences(spark.createDataFrame(rows, SCHEMA), resamples=200).collect()
    assert [(r.ci_low, r.ci_high, r.differs) for r in found] == [(1.0, 1.0, False)]
    assert platform_differences(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [1, 10, 95, 100])
def test_draws_of_all_parts_add_up(n):
    parts = [draws_of_part(42, n, part, 10, 500) for part in range(-(-n // 10))]
    assert (sum(parts) == n).all()
    assert all(abs(p.mean() - min(10, n - i * 10)) < 1 for i, p in enumerate(parts))
