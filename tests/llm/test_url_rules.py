"""URL filters: given rules against a plain version, and mined ones."""

import random
import re
from itertools import combinations

from turnstile.llm import url_rules
from turnstile.llm.queries import URL_RULES


def slow_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max((r.host + r.path for r in fits), key=len, default=None)


def test_given_rules(spark):
    urls = [None, "", "no-scheme.com/en/", "http://EXAMPLE.com/en/1", "http://www.example.com/en/", "http://a.b.example.com/en",
            "http://notexample.com/x", "http://x.net/es/?a=b", "http://x.net/fr", "https://com/", "http://x.com", "http://x.com?a=/b#c",
            "ftp://x.org/a://b.com/", "://y.com/", "http://y.com/a\nb", "http://y.com/a\nb"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r["id"]: (r["host"], r["path"], r["rule"]) for r in url_rules.judge(pages, URL_RULES).collect()}
    assert found == {i: slow_rule(u) for i, u in enumerate(urls)}


def test_mined_rules_judge_the_rest(spark):
    rules = [url_rules.Rule("block", "bad.com", "/"), url_rules.Rule("allow", "good.com", "/")]
    urls = ([f"http://bad.com/casino/win/{i}" for i in range(30)] + [f"http://good.com/news/win/{i}" for i in range(30)]
            + ["http://new.org/casino/win/1", "http://new.org/news/2", "http://new.org/other"])
    pages = spark.createDataFrame([(None, u) for u in urls], "page_id long, url string")
    found = [(r["path"], r["verdict"], r["tokens"]) for r in url_rules.judge(pages, rules, default="allow").collect()
             if r["host"] == "new.org"]
    assert sorted(found) == [("/casino/win/1", "block", ["path:casino"]), ("/news/2", "allow", ["path:news"]), ("/other", "allow", None)]


def test_given_rules_do_not_spread_by_their_own_tokens(spark):
    rules = [url_rules.Rule("block", "bad.com", "/en/"), url_rules.Rule("block", "net", "/fr"), url_rules.Rule("allow", "com", "/")]
    urls = ([f"http://bad.com/en/{i}" for i in range(30)] + [f"http://x.net/french/{i}" for i in range(30)]
            + [f"http://good.com/de/{i}" for i in range(30)] + ["http://new.org/en/1", "http://new.net/de/2", "http://new.org/french/3"])
    pages = spark.createDataFrame([(None, u) for u in urls], "page_id long, url string")
    found = {r["host"] + r["path"]: r["verdict"] for r in url_rules.judge(pages, rules).where("host like 'new.%'").collect()}
    assert found == {"new.org/en/1": "allow", "new.net/de/2": "allow", "new.org/french/3": "allow"}


def test_mined_rules_against_all_combinations(spark):
    """Every set of telling tokens is tried; the surest that fits a URL decides."""
    pick = random.Random(5)
    rules = [url_rules.Rule("block", "bad.com", "/"), url_rules.Rule("allow", "good.com", "/")]
    words, draw = "abcdefg", lambda shares: [w for w, share in zip("abcdefg", shares) if pick.random() < share]
    judged = ([("block", draw((.9, .8, .3, .1, .5, .5, .2))) for _ in range(150)]
              + [("allow", draw((.2, .5, .7, .6, .5, .5, .2))) for _ in range(150)])
    others = [draw([.5] * 7) for _ in range(60)]

    share = 0.5
    telling = [w for w in words if (n := sum(w in t for _, t in judged))
               and abs(sum(w in t for v, t in judged if v == "block") - n * share) >= 4 * (n * share * (1 - share)) ** 0.5]
    assert 2 <= len(telling) < 7
    mined = []
    for size in range(1, len(telling) + 1):
        for tokens in combinations(telling, size):
            hits = [v for v, t in judged if set(tokens) <= set(t)]
            for verdict in ("allow", "block"):
                n = hits.count(verdict)
                if n >= 0.01 * len(judged) and n / len(hits) >= 0.8:
                    mined.append((-n / len(hits), -n, size, tokens, verdict))
    expected = sorted(min((m for m in mined if set(m[3]) <= set(t)), default=(0, 0, 0, (), "none"))[4] for t in others)

    url = lambda host, tokens: (f"http://{host}/x?" + "&".join(f"{t}=1" for t in tokens),)
    pages = spark.createDataFrame([url("bad.com" if v == "block" else "good.com", t) for v, t in judged]
                                  + [url("new.org", t) for t in others], "url string").selectExpr("1 as page_id", "url")
    found = url_rules.judge(pages, rules, default="none").where("host = 'new.org'")
    assert sorted(r["verdict"] for r in found.collect()) == expected


def test_tracking_parameters_and_chance_labels_block_nothing(spark):
    rules = [url_rules.Rule("block", "bad.com", "/"), url_rules.Rule("allow", "good.com", "/"), url_rules.Rule("block", "net", "/")]
    track = "&".join(f"utm_{chr(97 + i)}=1" for i in range(26)) + "&ref=1&gclid=2&fbclid=3&page=4"
    site = "&".join(f"casino_{chr(97 + i)}=1" for i in range(26))  # 30 and 26 parameters that occur together
    urls = ([f"http://bad.com/{i}?{track}" for i in range(60)] + [f"http://good.com/{i}?{track}" for i in range(40)]
            + [f"http://bad.com/{i}?{site}" for i in range(40)] + [f"http://good.com/{i}" for i in range(40)]
            + [f"http://label.net/{i}" for i in range(50)] + [f"http://chance.bad.com/{i}" for i in range(5)]
            + [f"http://new.org/1?{track}", "http://label.org/2", "http://chance.org/3", "http://new.org/4?casino_k=1"])
    pages = spark.createDataFrame([(None, u) for u in urls], "page_id long, url string")
    found = {r["host"] + r["path"]: r["verdict"] for r in url_rules.judge(pages, rules).where("host like '%.org'").collect()}
    assert found == {"new.org/1": "allow", "label.org/2": "allow", "chance.org/3": "allow", "new.org/4": "block"}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://x.org/a")], "page_id long, url string")
    assert url_rules.judge(pages.where("false"), URL_RULES).count() == 0
    assert url_rules.judge(pages, []).first()["verdict"] == "allow"
