"""Parts and plain forms of URLs as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTS = r"(?s)://([^/?#]*)([^?#]*)(\?[^#]*)?"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that name where a reader came from, not what is read.
_TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid|sessionid)="

#: Named character references that HTML needs inside an attribute.
_NAMED = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}


def unescaped(text: Column) -> Column:
    """The text of an HTML attribute, its numeric and most common named character references
    decoded once. Others, and numbers of no character, stay as they are."""
    def character(part: Column) -> Column:
        code = (F.when(part.rlike("^&#[0-9]{1,7};$"), F.regexp_extract(part, "([0-9]+)", 1).cast("long"))
                .when(part.rlike("^&#[xX][0-9a-fA-F]{1,6};$"),
                      F.conv(F.regexp_extract(part, "[xX]([0-9a-fA-F]+)", 1), 16, 10).cast("long")))
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        found = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        for name, meant in _NAMED.items():
            found = F.coalesce(found, F.when(part == name, F.lit(meant)))
        return F.coalesce(found, part)

    parts = F.regexp_extract_all(text, F.lit("(&#?[A-Za-z0-9]{1,8};|&|[^&]+)"), 1)
    return F.when(F.instr(text, "&") > 0, F.array_join(F.transform(parts, character), "")).otherwise(text)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, group), F.lit(""))


def host(url: Column) -> Column:
    """What stands between the first :// and the path, A-Z lower-cased; else empty."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """The path, up to the query or fragment; else empty."""
    return _part(url, 2)


def plain_url(url: Column) -> Column:
    """One form for addresses of one page: no scheme, www., default port, closing slash,
    fragment or tracking parameters, and the other parameters sorted. Null for null."""
    bare = F.regexp_replace(F.regexp_replace(host(url), r"^www\.", ""), r":(80|443)$", "")
    asked = F.filter(F.split(F.substring(_part(url, 3), 2, 1 << 30), "&"),
                     lambda p: (p != "") & ~p.rlike(_TRACKING))
    query = F.concat_ws("&", F.array_sort(asked))
    return F.when(url.isNotNull(), F.when(
        F.instr(url, "://") == 0, url).otherwise(
        F.concat(bare, F.regexp_replace(path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query))
                 .otherwise(""))))


def resolved(link: Column, base: Column) -> Column:
    """The full address that ``link`` means on the page at ``base``, without . and .. steps.
    Null if it has no host: other schemes, or a relative link on a page without one."""
    root = F.regexp_extract(base, r"(?s)^([^:/?#]+://[^/?#]*)", 1)
    here = path(base)
    full = (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(root == "", None)
            .when(link.startswith("//"), F.concat(F.substring_index(root, "//", 1), link))
            .when(link.startswith("/"), F.concat(root, link))
            .when(link.startswith("?"), F.concat(root, here, link))
            .when(link.rlike("^(#|$)"), base)
            .otherwise(F.concat(root, F.when(here == "", "/").otherwise(F.regexp_replace(here, "[^/]*$", "")), link)))
    steps = F.split(F.regexp_replace(path(full), r"/(\.\.?)$", "/$1/"), "/")
    kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step)))))
    plain = F.concat(F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)", 1), F.array_join(kept, "/"),
                     F.regexp_extract(full, r"(?s)://[^?#]*(.*)$", 1))
    return F.when(F.instr(full, "://") > 0, F.when(path(full).rlike(r"/\.\.?(/|$)"), plain).otherwise(full))
