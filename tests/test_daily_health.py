from collections import Counter

from eventframes.jobs import ingest_jobs, log_jobs, reading_jobs
from eventframes.sources import tables


def test_days_add_up_from_the_single_reports(spark, odd):
    log = {(r.topic, r.partition, r.offset): r.timestamp.date() for r in tables.load(spark, odd, "topic_messages").collect()}
    messages = Counter((topic, day) for (topic, _, _), day in log.items())
    dead = Counter((r.topic, log[r.topic, r.partition, r.offset]) for r in ingest_jobs.ingest_quarantine(spark, odd).collect() if r.reason)
    kept = Counter((r.topic, r.timestamp.date()) for r in log_jobs.message_dedup(spark, odd).collect())
    first = {}
    for r in tables.load(spark, odd, "send_log").collect():
        first[r.topic, r.key] = min(r.sent_at, first.get((r.topic, r.key), r.sent_at))
    sent, lost = Counter((topic, at.date()) for (topic, _), at in first.items()), Counter()
    for r in reading_jobs.delivery_report(spark, odd).collect():
        lost[r.topic, first[r.topic, r.key].date()] += not r.delivered
    got, before = reading_jobs.daily_ingest_health(spark, odd).orderBy("topic", "day").collect(), []
    assert {(r.topic, r.day) for r in got} == set(messages) | set(sent)
    for r in got:
        day = (r.topic, r.day)
        assert (r.messages, r.dead, r.redelivered, r.sent, r.lost) == (
            messages[day], dead[day], messages[day] - kept[day], sent[day], lost[day])
        usual = [n for topic, n in before if topic == r.topic][-7:]
        assert r.usual == (sum(usual) / len(usual) if usual else None)
        before.append((r.topic, r.messages))
