"""Two sources that both hold contacts keep their own landed rows."""

from datetime import datetime, timezone

from feedline.plans import runs as R


def test_sources_do_not_share_a_landing(spark, scratch):
    store = R.FeedStore.under(scratch).create(spark)
    clock = datetime(2024, 1, 1, tzinfo=timezone.utc)
    for n, source in enumerate(("crmhub", "othercrm")):
        batch = spark.createDataFrame([(n, str(n), 0, f'{{"id":"{n}"}}')],
                                      "version_id long, id string, modified_ms long, record string")
        R.land_run(spark, store, batch, "20240101_000000", clock, source, "contacts")
        R.commit_success(spark, store, source, "contacts", "20240101_000000", clock, 1)
    for n, source in enumerate(("crmhub", "othercrm")):
        assert [r["version_id"] for r in R.read_trusted(spark, store, source).collect()] == [n]
