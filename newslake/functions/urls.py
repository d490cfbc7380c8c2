"""URL expressions: splitting, hosts, article-URL rules, relative resolution, fetch encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme, netloc, path, query (without '?'), fragment (without '#')
URL_PARTS = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def part(url, i: int) -> Column:
    return F.regexp_extract(_col(url), URL_PARTS, i)


def scheme(url) -> Column:
    return part(url, 1)


def netloc(url) -> Column:
    return part(url, 2)


def path(url) -> Column:
    return part(url, 3)


def host(url) -> Column:
    """Host of the URL without user info or port."""
    return F.regexp_replace(F.regexp_replace(netloc(url), r"^.*@", ""), r":\d*$", "")


def site(url) -> Column:
    """Lower-cased host without a leading 'www.', for same-site comparisons."""
    return F.regexp_replace(F.lower(host(url)), r"^www\.", "")


def path_segments(p: Column) -> Column:
    """Segments of a path stripped of leading and trailing '/' (empty inner segments kept)."""
    return F.split(F.regexp_replace(p, r"^/+|/+$", ""), "/")


def article_rule_match(rule: Column, url) -> Column:
    """Whether the lower-cased URL path fits the source's article-URL rule family."""
    p = F.lower(path(url))
    segs = path_segments(p)
    nonempty = F.size(F.filter(F.split(p, "/"), lambda s: s != ""))
    last = F.element_at(segs, -1)
    dated_business = p.startswith("/business/") & p.rlike(r"-\d{4}-\d{2}-\d{2}/?$")
    article_path = (
        ~(p.contains("/archive/") | p.contains("/newsletter") | p.contains("/abonnement"))
        & p.rlike(r"/article/|/flash-infos/.+")
    )
    articles_html = (p.endswith(".html") & p.contains("/articles/")) | (p.startswith("/news/") & (nonempty >= 2))
    news_slug = (F.size(segs) >= 3) & ~last.rlike(r"^[0-9]+$") & p.startswith("/news/") & last.contains("-")
    return F.coalesce(
        F.when(rule == "dated_business", dated_business)
        .when(rule == "article_path", article_path)
        .when(rule == "articles_html", articles_html)
        .when(rule == "news_slug", news_slug),
        F.lit(False),
    )


def resolve(base, ref) -> Column:
    """``ref`` resolved against ``base`` as a browser would (absolute, network-path, absolute-path,
    query-only, fragment-only and relative-path references; dot segments removed)."""
    b, r = _col(base), F.trim(_col(ref))
    b_scheme, b_net, b_path, b_query = scheme(b), netloc(b), path(b), part(b, 4)
    origin = F.concat(b_scheme, F.lit("://"), b_net)
    directory = F.regexp_replace(b_path, r"[^/]*$", "")
    joined = (
        F.when(r.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), r)
        .when(r.startswith("//"), F.concat(b_scheme, F.lit(":"), r))
        .when(r.startswith("/"), F.concat(origin, r))
        .when(r == "", b)
        .when(r.startswith("?"), F.concat(origin, b_path, r))
        .when(r.startswith("#"), F.concat(origin, b_path, F.when(b_query != "", F.concat(F.lit("?"), b_query)).otherwise(F.lit("")), r))
        .otherwise(F.concat(origin, F.when(directory == "", F.lit("/")).otherwise(directory), r))
    )
    return remove_dot_segments(joined)


def remove_dot_segments(url: Column) -> Column:
    p = path(url)
    # ``.`` adds nothing; each ``..`` takes away the segment before it, but never the leading empty one.
    kept = F.aggregate(
        F.split(p, "/", -1),
        F.array().cast("array<string>"),
        lambda done, s: F.when(s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(s == ".", done).otherwise(F.array_append(done, s)),
    )
    cleaned = F.concat(F.array_join(kept, "/"), F.when(p.rlike(r"/\.\.?$"), "/").otherwise(""))
    rebuilt = F.concat(
        F.when(scheme(url) != "", F.concat(scheme(url), F.lit(":"))).otherwise(F.lit("")),
        F.when(url.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://") | url.startswith("//"), F.concat(F.lit("//"), netloc(url))).otherwise(F.lit("")),
        cleaned,
        F.when(url.rlike(r"^[^#]*\?"), F.concat(F.lit("?"), part(url, 4))).otherwise(F.lit("")),
        F.when(url.contains("#"), F.concat(F.lit("#"), part(url, 5))).otherwise(F.lit("")),
    )
    return F.when(p.contains("."), rebuilt).otherwise(url)


def percent_encode(text: Column, safe_class: str) -> Column:
    """Characters outside unreserved and ``safe_class`` as %XX of their UTF-8 bytes."""
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    keep = rf"^[A-Za-z0-9_.~\-{safe_class}]$"
    encoded = F.transform(
        chars,
        lambda c: F.when(c.rlike(keep), c).otherwise(F.regexp_replace(F.hex(F.encode(c, "UTF-8")), "(..)", "%$1")),
    )
    return F.array_join(encoded, "")


def fetch_url(url) -> Column:
    """Trimmed URL with an IDNA host and percent-encoded path, query and fragment."""
    u = F.trim(_col(url))
    net = netloc(u)
    userinfo = F.regexp_extract(net, r"^(.*@)", 1)
    port = F.regexp_extract(net, r"(:\d*)$", 1)
    h = host(u)
    idna = F.lower(F.try_reflect(F.lit("java.net.IDN"), F.lit("toASCII"), h))
    q = part(u, 4)
    frag = part(u, 5)
    return F.concat(
        F.when(scheme(u) != "", F.concat(scheme(u), F.lit(":"))).otherwise(F.lit("")),
        F.when(net != "", F.concat(F.lit("//"), userinfo, F.coalesce(idna, h), port)).otherwise(F.lit("")),
        percent_encode(path(u), "/:%"),
        F.when(u.rlike(r"^[^#]*\?") & (q != ""), F.concat(F.lit("?"), percent_encode(q, "=&?/%:+,"))).otherwise(F.lit("")),
        F.when(frag != "", F.concat(F.lit("#"), percent_encode(frag, ""))).otherwise(F.lit("")),
    )


def canonical(url) -> Column:
    """Spelling-insensitive form: scheme and host lower-cased, no leading 'www.', no trailing '/'."""
    u = F.trim(_col(url))
    s = F.lower(scheme(u))
    net = F.regexp_replace(F.lower(netloc(u)), r"^www\.", "")
    p = path(u)
    p2 = F.when((F.length(p) > 1) & p.endswith("/"), F.regexp_replace(p, "/$", "")).otherwise(p)
    q = F.when(u.rlike(r"^[^#]*\?"), F.concat(F.lit("?"), part(u, 4))).otherwise(F.lit(""))
    f = F.when(u.contains("#"), F.concat(F.lit("#"), part(u, 5))).otherwise(F.lit(""))
    return F.concat(F.when(s != "", F.concat(s, F.lit(":"))).otherwise(F.lit("")), F.when(net != "", F.concat(F.lit("//"), net)).otherwise(F.lit("")), p2, q, f)
