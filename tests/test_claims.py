from random import Random

import pytest

from tests.support.tables import create_df, collect_sorted_rows
from tillhouse.operators import claims as claims_module
from tillhouse.operators.claims import find_losing_claimants


def assert_claims_match_reference(
    spark, requests: dict[int, set[str]], slice_rows: int
) -> list[tuple]:
    granted_claims, rejected_claimants = set(), []
    for claimant, claims in sorted(requests.items()):
        if claims & granted_claims:
            rejected_claimants.append((claimant,))
        else:
            granted_claims |= claims
    rows = [
        (claimant, claim)
        for claimant, claims in requests.items()
        for claim in sorted(claims)
    ]
    claims = create_df(spark, "claimant long, claim string", rows)
    assert (
        collect_sorted_rows(find_losing_claimants(claims, slice_rows))
        == rejected_claimants
    )
    return rejected_claimants


@pytest.fixture
def swept(monkeypatch):
    """Record the number of rows each `_sweep` call passes to Python."""
    row_counts = []
    original_sweep = claims_module._sweep

    def sweep_spy(conflicts_df, slices):
        row_counts.append(conflicts_df.count())
        return original_sweep(conflicts_df, slices)

    monkeypatch.setattr(claims_module, "_sweep", sweep_spy)
    return row_counts


def test_duplicates_and_hot_key_are_resolved_with_joins_only(spark, swept):
    requests = {key: {f"id {key // 2}", f"mail {key}"} for key in range(2_000)}
    requests |= {key: {f"id {key}", "hot mail"} for key in range(2_000, 4_000)}
    assert (
        len(assert_claims_match_reference(spark, requests, slice_rows=100))
        == 1_000 + 1_999
    )
    assert swept == []


def test_rejected_claimant_does_not_reserve_other_keys(spark):
    requests = {1: {"id 1", "mail a"}, 2: {"id 1", "mail b"}, 3: {"id 2", "mail b"}}
    assert assert_claims_match_reference(spark, requests, slice_rows=100) == [(2,)]


def test_no_claimants_are_rejected_without_conflicts(spark):
    assert (
        assert_claims_match_reference(spark, {1: {"a"}, 2: {"b"}}, slice_rows=100) == []
    )


@pytest.mark.parametrize("slice_rows", [10_000, 1_500, 500])
def test_long_conflict_chain_is_scanned_at_most_twice(spark, swept, slice_rows):
    requests = {
        claimant: {str(claimant), str(claimant + 1)} for claimant in range(2_000)
    }
    assert len(assert_claims_match_reference(spark, requests, slice_rows)) == 1_000
    assert 0 < sum(swept) < 2 * 4_000


@pytest.mark.parametrize("giant", [100, 101])
def test_resolves_conflict_chain_with_claimant_exceeding_slice_size(spark, giant):
    requests = {claimant: {str(claimant), str(claimant + 1)} for claimant in range(130)}
    requests[giant] |= {f"extra {value}" for value in range(70)}
    requests.update({value + 200: {f"extra {value}"} for value in range(70)})
    assert_claims_match_reference(spark, requests, slice_rows=60)


@pytest.mark.parametrize("giant", [-1, 1])
def test_claimant_can_span_multiple_slices(spark, giant):
    requests = {0: {"0"}, giant: set(map(str, range(90)))}
    requests.update({value + 10: {str(value)} for value in range(1, 90)})
    assert_claims_match_reference(spark, requests, slice_rows=40)


@pytest.mark.parametrize("seed", range(3))
def test_random_conflicts_with_hot_key_match_reference(spark, seed):
    rng = Random(seed)
    values = ["hot"] * 40 + [str(value) for value in range(200)]
    requests = {claimant: set(rng.choices(values, k=3)) for claimant in range(150)}
    assert_claims_match_reference(spark, requests, slice_rows=50)
