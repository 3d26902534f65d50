import collections
import re

from pyspark.sql import functions as F

from stratalake.llm import phrases, url_rules


def expected_verdict(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.DOTALL).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    rule, verdict = None, "block" if re.search(r"\.(jpg|js)$|/cgi-bin/", path) else "allow"
    for outcome, site in sorted(url_rules.SITES, key=lambda s: len(s[1])):
        rule_host, rule_path = site.split("/", 1)
        if ("." + host).endswith("." + rule_host) and path.startswith("/" + rule_path):
            rule, verdict = site, outcome
    return host, path, rule, verdict


def test_sites_and_files_are_judged_like_single_rules(spark):
    urls = [None, "", "no scheme", "http://", "https://net", "https://net/", "https://NET/x", "http://a.net/?q=/fr/", "http://planet/", "http://a.b.example.net/en/1#top",
            "http://example.net/en", "http://example.com/x.net/", "http://m.example.com/de/3?x#y", "ftp://x.org/fr/://net/", "http://x.org/fr", "http://é.org/fr/日本",
            "http://a.com/i.jpg", "http://a.com/i.jpg?x", "http://a.com/i.jpgs", "http://a.org/fr/i.jpg", "http://a.com/cgi-bin/run", "http://a.com#/cgi-bin/",
            "http://" + "a" * 5000 + ".net/" + "b" * 70_000, "http://x\n.net/\ny"]
    pages = spark.createDataFrame([(i, u, i, "x") for i, u in enumerate(urls)], "page_id long, url string, last int, rule string").repartition(3)
    rules = [*url_rules.NO_PROSE, *url_rules.site_rules(url_rules.SITES)]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(spark, pages, rules).collect()}
    assert found == {i: expected_verdict(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(spark, pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(spark, pages, [], "block").collect()} == {"block"}


def test_globs_match_like_regular_expressions():
    import numpy as np

    globs = ["", "*", "**", "?", "a?c", "*.b*/**", r"\*\?\\", "é?*", "**x**y**", "a**/b", "/" * 70, "??"]
    texts = ["", "a", "abc", "a/c", "aéc", "x.bc/d/e", "*?\\", "éé", "é日本", "axbyc", "a/q/b", "ab", "/" * 70, "/" * 71, "日本", "xy/"]
    pattern = {"*": "[^/]*", "**": ".*", "?": "[^/]"}
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    hits = url_rules.GlobAutomaton(globs).matches(np.frombuffer(b"".join(data), np.uint8), offsets)
    for glob, hit in zip(globs, hits, strict=True):
        regex = "".join(pattern.get(m) or re.escape(m[-1]) for m in re.findall(r"\\.|\*\*|.", glob))
        assert hit.tolist() == [re.fullmatch(regex, t, re.DOTALL) is not None for t in texts], glob


def expected_phrases(rows, least, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in [("und" if l is None else l, t) for l, t in rows]:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        common = {p: f for p, f in found.items() if f >= least and len(p) > 1}
        inside = collections.Counter()
        for p, f in common.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], f)
        scored = []
        for p, a in common.items():
            if 100 * inside[p] >= 100 * a:
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_are_those_of_a_plain_count(spark):
    verse = "The  quick brown\tfox jumps over the lazy dog, the quick BROWN fox sleeps! Ünder the old bridge"
    rows = [("en", verse), ("en", verse + ". " + verse), ("en", "quick brown fox\njumps"), (None, verse), (None, None), ("", "a b a b a b a b a b"), ("de", ""), ("de", " ,, .\n"),
            ("de", "x"), ("en", "one"), ("en", "one two"), ("fr", "é é é é é é é é é"), ("en", " ".join(f"w{i % 7} w{i % 3}" for i in range(3000))), ("und", "the quick")]
    docs = spark.createDataFrame([(l, t, 1, "x") for l, t in rows], "lang string, text string, n int, chunk string").repartition(4)
    for least, top in ((2, 2000), (3, 5), (100, 2000)):
        found = sorted(map(tuple, phrases.mine_phrases(spark, docs, least, top).collect()))
        assert found == expected_phrases(rows, least, top)
    assert phrases.mine_phrases(spark, docs.limit(0)).count() == 0


def test_scores_past_64_bits_are_exact(spark):
    common = [("en", "a b", 2, 10 ** 15), ("en", "a", 1, 10 ** 15 + 1), ("en", "b", 1, 3 * 10 ** 15)]
    scored = phrases.score_phrases(spark.createDataFrame(common, "lang string, phrase string, size int, f long"),
                                   spark.createDataFrame([("en", 9 * 10 ** 15 + 7)], "lang string, n long")).first()
    assert scored["score"] == 1000 * 10 ** 15 * (9 * 10 ** 15 + 7) // ((10 ** 15 + 1) * 3 * 10 ** 15)
