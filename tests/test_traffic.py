"""The traffic report against the scored requests, and over a restart."""

import pandas as pd
from churnwise.plans import streams
from churnwise.sources import tables as T
from compare import assert_frames_match


def test_report_agrees_with_the_scored_requests(spark, sf_tiny):
    rows = T.read_table(spark, sf_tiny, T.SCORE_REQUESTS).drop("payload").toPandas()
    scored = streams.request_scoring_stream(spark, sf_tiny).toPandas().set_index("request_id")["probability"]
    rows["hour"] = rows.received_at.dt.floor("h")
    rows["delay"] = (rows.received_at - rows.sent_at) / pd.Timedelta(seconds=1)
    once = rows.drop_duplicates("request_id").copy()
    once["probability"] = once.request_id.map(scored)
    groups = once.groupby(["hour", "source"])
    want = pd.DataFrame({
        "requests": groups.size(), "redeliveries": rows.groupby(["hour", "source"]).size() - groups.size(),
        "unparseable": groups.probability.apply(lambda p: int(p.isna().sum())),
        "avg_probability": groups.probability.mean(), "max_delay_seconds": groups.delay.max()}).reset_index()
    assert want.redeliveries.sum() > 0 and want.unparseable.sum() > 0
    assert_frames_match(streams.scoring_traffic_monitor(spark, sf_tiny).toPandas(), want)
