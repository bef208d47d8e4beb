from lorekeep.plans import index_jobs


def test_distinct_owner_estimates_within_five_percent(spark, sf001, odd):
    for data in (sf001, odd):
        exact = {r["spell"]: r["distinct_owners"] for r in index_jobs.owner_counts_per_spell(spark, data).collect()}
        approx = {r["spell"]: r["distinct_owners"] for r in index_jobs.approx_distinct_owners_per_spell(spark, data).collect()}
        assert set(approx) == set(exact)
        assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
