import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventframes.llm.url_filter import LEAST_PURITY, LEAST_URLS, PRIOR_LABELS, PRIOR_PURITY, RULES, alike, judged_urls, page_verdicts


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def plain_rule(host, path):
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fit, key=lambda r: len(r.host + r.path), default=None)


URLS = [
    None, "", "no scheme", "http://", "http://ORG", "http://org/", "http://a.ORG/x", "http://xorg/x", "x://y://z.org/en/1?a#b",
    "https://a.example.org/en/1/2", "https://example.org/en/2", "https://example.org/es/1", "https://a.com/fr/?q=/de/", "http://a.com/de/#x",
    "http://a.com?x/de/", "http://É.net/a\nb/c", "http://a.net//x//y/z/1/2/3/4", "http://example.org:80/es/",
]


def test_parts_and_rules(spark):
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)] + [(0, None, "clash")], "id int, url string, host string")
    got = judged_urls(df, F.col("url"), F.lit(None).cast("boolean")).collect()
    assert len(got) == len(URLS) + 1
    for r in got:
        host, path = plain_parts(r.row.url)
        rule = plain_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path), r.row.url
        assert r.verdict == (rule.verdict if rule else "allow")
    assert judged_urls(df.limit(0), F.col("url"), F.lit(True)).count() == 0


def test_bad_branch_is_blocked_and_similar_branches_merge(spark):
    # A made-up host: articles in two languages are good, its /tag/ pages bad.
    rows = [(f"http://site.net/{lang}/{i}", i % 4 > 0 or None) for lang in ("en", "it") for i in range(60)]
    rows += [(f"http://site.net/tag/{i}", False if i % 3 else None) for i in range(60)]
    got = judged_urls(spark.createDataFrame(rows, "url string, good boolean"), F.col("url"), F.col("good")).collect()
    assert {(r.path.split("/")[1], r.template, r.verdict) for r in got} == {
        ("en", "/en|it/*", "allow"), ("it", "/en|it/*", "allow"), ("tag", "/tag/*", "block")}


def test_many_small_steps_do_not_join_good_and_bad(spark):
    # A made-up host: nine sections of 100 pages, from a tenth to nine tenths good.
    rows = [(f"http://site.net/s{k}/{i}", i < 10 * k) for k in range(1, 10) for i in range(100)]
    got = judged_urls(spark.createDataFrame(rows, "url string, good boolean"), F.col("url"), F.col("good")).collect()
    verdicts = {(r.path[1:3], r.verdict) for r in got}
    assert len(got) == 900 and len(verdicts) == 9
    assert verdicts >= {("s1", "block"), ("s2", "block"), ("s3", "block"), ("s7", "allow"), ("s8", "allow"), ("s9", "allow")}


def test_deep_and_small_sections_of_large_hosts_are_judged(spark):
    # Made-up hosts: a bad folder at the sixth level, and one bad section among sixty.
    rows = [(f"http://deep.net/a/b/c/d/e/{'bad' if i % 2 else 'good'}/{i}", i % 2 == 0) for i in range(400)]
    rows += [(f"http://wide.net/s{k}/{i}", k != 7) for k in range(60) for i in range(100)]
    rows += [("http://deep.net" + "/x" * 900, None)]
    got = judged_urls(spark.createDataFrame(rows, "url string, good boolean"), F.col("url"), F.col("good")).collect()
    assert len(got) == len(rows)
    blocked = {r.path.rpartition("/")[0] for r in got if r.verdict == "block"}
    assert blocked == {"/a/b/c/d/e/bad", "/s7"}
    assert all(r.verdict == "block" for r in got if r.path.rpartition("/")[0] in blocked)


def plain_verdicts(pages):
    """Verdicts of one host's (path, good) pages by a tree held in memory."""
    paths = [path[1:].split("/") for path, _ in pages]
    templates, depth = [()] * len(pages), max(map(len, paths))
    for level in range(depth):
        going = [i for i, p in enumerate(paths) if len(p) > level]
        n, of = Counter((templates[i], paths[i][level]) for i in going), Counter(templates[i] for i in going)
        for i in going:
            t, segment = templates[i], paths[i][level]
            templates[i] = t + (segment if n[t, segment] >= LEAST_URLS else "*",)
            paths[i] = paths[i] if of[t] >= LEAST_URLS else []

    def purities(templates):
        labels = defaultdict(list)
        for template, (_, good) in zip(templates, pages):
            labels[template] += [good] * (good is not None)
        return {t: ((sum(v) + PRIOR_LABELS * PRIOR_PURITY) / (len(v) + PRIOR_LABELS), len(v) + PRIOR_LABELS) for t, v in labels.items()}

    for level in reversed(range(depth)):
        rated, siblings, names = purities(templates), defaultdict(list), {}
        for t in rated:
            if len(t) > level:
                siblings[t[:level], t[level + 1:]].append(t)
        for branches in siblings.values():
            times = Counter(rated[t] for t in branches)
            records = [(*record, n) for record, n in times.items()]
            group, members = dict(zip(times, alike(records))), defaultdict(set)
            for t in branches:
                members[group[rated[t]]].add(t[level])
            name = {g: "|".join(sorted({min(m), max(m)})) if len(members) > 1 else "*" for g, m in members.items()}
            names |= {t: t[:level] + (name[group[rated[t]]],) + t[level + 1:] for t in branches}
        templates = [names.get(t, t) for t in templates]
    rated = purities(templates)
    return Counter((path, "block" if rated[t][0] < LEAST_PURITY else "allow") for t, (path, _) in zip(templates, pages))


def test_learned_verdicts_match_a_tree_in_memory(spark):
    chance = random.Random(5)
    rows = []
    for host in range(6):
        # Made-up paths of up to five segments; what the second one is decides how good a page is.
        for _ in range(500):
            parts = [chance.choice("abc") for _ in range(chance.randint(1, 4))] + [str(chance.randint(0, 80))]
            good = chance.random() < {"a": 0.1, "b": 0.9}.get(parts[1], 0.5)
            rows.append((f"http://h{host}.net/" + "/".join(parts), good if chance.random() < 0.7 else None))
    got = judged_urls(spark.createDataFrame(rows, "url string, good boolean"), F.col("url"), F.col("good")).collect()
    for host in range(6):
        pages = [(plain_parts(url)[1], good) for url, good in rows if f"//h{host}." in url]
        found = Counter((r.path, r.verdict) for r in got if r.host == f"h{host}.net")
        assert found == plain_verdicts(pages)
        assert len({verdict for _, verdict in found}) == 2


def test_real_pages(spark, odd):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    got = page_verdicts(spark, odd).collect()
    assert len(got) == spark.read.parquet(f"{odd}/pages.parquet").count()
    for r in got:
        rule = plain_rule(*plain_parts(pages[r.page_id]))
        assert (r.host, r.path) == plain_parts(pages[r.page_id])
        assert rule is None or (r.rule, r.verdict) == (rule.host + rule.path, rule.verdict)
