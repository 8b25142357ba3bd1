"""Text expressions: literal substring counting, word counts and HTML helpers.
All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"(?U)\s+"

# English month names, in calendar order.
MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december")


def c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def lowered(text, lang, keep_case_langs=("zh",)) -> Column:
    """Lower-cased text, except for languages written without case."""
    return F.when(c(lang).isin(*keep_case_langs), c(text)).otherwise(F.lower(c(text)))


def padded(text, lang) -> Column:
    return F.concat(F.lit(" "), lowered(text, lang), F.lit(" "))


def count_occurrences(text, term) -> Column:
    """Non-overlapping occurrences of ``term`` found left to right."""
    text, term = c(text), c(term)
    n = (F.length(text) - F.length(F.replace(text, term, F.lit("")))) / F.length(term)
    return F.when(F.length(term) > 0, n.cast("int")).otherwise(F.lit(0))


def word_count(text) -> Column:
    return F.regexp_count(c(text), F.lit(r"(?U)\S+"))


def collapse_ws(text) -> Column:
    return F.trim(F.regexp_replace(c(text), WS, " "))


def strip_tags(html) -> Column:
    return F.regexp_replace(c(html), r"(?s)<[^>]*>", " ")


def remove_elements(html, tags) -> Column:
    out = c(html)
    for t in tags:
        out = F.regexp_replace(out, rf"(?is)<{t}\b[^>]*>.*?</{t}\s*>", " ")
    return out


def first_inner(html, tag) -> Column:
    """Inner text of the first <tag>...</tag>, or null."""
    inner = F.regexp_extract(c(html), rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>", 1)
    return F.when(c(html).rlike(rf"(?is)<{tag}\b[^>]*>.*?</{tag}\s*>"), inner)


def iso_date(s) -> Column:
    """A date from 'YYYY-MM-DD' text; impossible or other formats are null."""
    s = c(s)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def url_origin(url) -> Column:
    return F.regexp_extract(c(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)


_MONTH = "(?:" + "|".join(rf"{m[:3]}(?:{m[3:]})?" if m[3:] else m for m in MONTHS).replace("sep(?:", "sept?(?:") + r")\b\.?"
_DAY = r"\d{1,2}(?:st|nd|rd|th)?"
_WRITTEN_DATE = rf"(?i)\b(?:{_DAY} +(?:of +)?{_MONTH}|{_MONTH} +{_DAY}),? +\d{{4}}\b"
_SLUG_DATE = rf"(?i)-(\d{{1,2}}-(?:\d{{1,2}}|{_MONTH})-(?:\d{{4}}|\d{{2}}))/?(?:[?#].*)?$"
_PATH_DATE = r"/(\d{4})/(\d{1,2})/(\d{1,2})(?:[/?#]|$)"


def _month_number(text: Column) -> Column:
    """1 to 12 for text that holds an English month name or its first letters, else 0."""
    first = F.lower(F.regexp_extract(text, rf"(?i)({_MONTH})", 1))
    return F.array_position(F.array(*[F.lit(m[:3]) for m in MONTHS]), F.substring(first, 1, 3))


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of three numbers, null where there is no such day."""
    parts = [F.lpad(p.cast("string"), n, "0") for p, n in ((year, 4), (month, 2), (day, 2))]
    return F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd")


def written_date(text) -> Column:
    """The first date written out in English that exists: '31 March 2025', 'March 31st, 2025', '3rd of Sept. 2024'."""
    found = F.regexp_extract_all(collapse_ws(text), F.lit(_WRITTEN_DATE), F.lit(0))
    dates = F.transform(found, lambda d: _calendar_date(F.right(d, F.lit(4)), _month_number(d),
                                                        F.regexp_extract(d, r"(?<!\d)(\d{1,2})(?!\d)", 1)))
    return F.try_element_at(F.filter(dates, lambda d: d.isNotNull()), F.lit(1))


def url_date(url) -> Column:
    """The date in an address: a last part ending in -day-month-year ('-31-03-25', '-31-mar-2025'), else /year/month/day."""
    slug = F.split(F.regexp_extract(c(url), _SLUG_DATE, 1), "-")
    day, month, year = (F.try_element_at(slug, F.lit(i)) for i in (1, 2, 3))
    month = F.when(month.rlike(r"^\d+$"), month).otherwise(_month_number(month).cast("string"))
    year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    path = [F.regexp_extract(c(url), _PATH_DATE, i) for i in (1, 2, 3)]
    return F.coalesce(F.when(F.size(slug) == 3, _calendar_date(year, month, day)),
                      F.when(path[0] != "", _calendar_date(*path)))
