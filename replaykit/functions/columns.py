"""Scalar column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing page of one day on the statistics site; the site applies the date and
# ranking filters itself.
LISTING_TEMPLATE = "%s/stats/matches?startDate=%s&endDate=%s&rankingFilter=Top50"

# Buy-type bands on a side's equipment value at the end of freeze time:
# eco < 5000 <= semi_eco < 10000 <= semi_buy < 20000 <= full_buy.
DEFAULT_BUY_BANDS = ((5000, "eco"), (10000, "semi_eco"), (20000, "semi_buy"))
TOP_BUY_TYPE = "full_buy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def listing_url(base_url: str, ds: Column | str) -> Column:
    """URL of a day's match listing: ``{base}/stats/matches?startDate={ds}&endDate={ds}&rankingFilter=Top50``."""
    d = _col(ds)
    return F.format_string(LISTING_TEMPLATE, F.lit(base_url), d, d)


def absolute_url(base_url: str, href: Column | str) -> Column:
    """Plain concatenation of the site and a link, not URL resolution: an absolute
    link is prefixed too, as the daily job does."""
    return F.concat(F.lit(base_url), _col(href))


def match_id_from_path(path: Column | str) -> Column:
    """Match id of an archive: remove every literal ``.rar``, then keep the text
    after the last ``/`` (``/tmp/d/a.rar.b.rar`` gives ``a.b``)."""
    return F.substring_index(F.replace(_col(path), F.lit(".rar"), F.lit("")), "/", -1)


def archive_path(root: str, ds: Column | str, url: Column | str) -> Column:
    """Staging path of a downloaded archive: ``{root}/{ds}/{last URL segment}.rar``.
    A query string stays part of the name; a trailing ``/`` gives ``.rar``."""
    return F.concat(F.lit(root.rstrip("/") + "/"), _col(ds), F.lit("/"),
                    F.substring_index(_col(url), "/", -1), F.lit(".rar"))


def error_text(status: Column | str, url: Column | str) -> Column:
    """The daily job's error for a failed request: ``Error {status} for {url}``,
    with ``None`` for a missing status."""
    return F.concat(F.lit("Error "), F.coalesce(_col(status).cast("string"), F.lit("None")),
                    F.lit(" for "), _col(url))


def format_run_time(ts: Column | str) -> Column:
    """A run's time in UTC as ``MMM-dd HH:mm:ss``, e.g. ``Jan-05 01:00:00``,
    whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "MMM-dd HH:mm:ss")


def buy_type(value: Column | str, bands=DEFAULT_BUY_BANDS, top: str = TOP_BUY_TYPE) -> Column:
    """Label an equipment value by ascending ``(upper bound, label)`` bands; the
    value at or above the last bound gets ``top``; NULL stays NULL."""
    v = _col(value)
    expr = None
    for bound, label in bands:
        expr = F.when(v < bound, F.lit(label)) if expr is None else expr.when(v < bound, F.lit(label))
    return expr.when(v.isNotNull(), F.lit(top))


def mmss(total_seconds: Column | str) -> Column:
    """Whole seconds as two-digit ``mm:ss``."""
    s = _col(total_seconds).cast("long")
    return F.format_string("%02d:%02d", F.floor(s / 60).cast("long"), F.pmod(s, F.lit(60)).cast("long"))
