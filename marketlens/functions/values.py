"""Column expressions for ids, dates, ratings and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE, NEUTRAL, POSITIVE = 0, 1, 2
CLASSES = (NEGATIVE, NEUTRAL, POSITIVE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_id(text: Column | str) -> Column:
    """Text to BIGINT; NULL unless the text is an integer ('N/A' and '1.5' give NULL)."""
    return _col(text).try_cast("bigint")


def epoch_day_text(epoch_seconds: Column | str) -> Column:
    """Epoch seconds (as text or number) to the UTC calendar date 'yyyy-MM-dd'.

    Pure integer arithmetic on days, so the result does not depend on the session time zone.
    """
    secs = _col(epoch_seconds).try_cast("bigint")
    # Days beyond the range of an int are no calendar dates: NULL.
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).try_cast("int")).cast("string")


def text_date(text: Column | str) -> Column:
    """The date written in the first ten characters ('yyyy-MM-dd'); NULL if not a date."""
    day = F.substring(_col(text), 1, 10)
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Calendar days from the earlier date text to the later one; negative if reversed."""
    return F.datediff(text_date(later), text_date(earlier))


def rating_sentiment(rating: Column | str) -> Column:
    """'Positive' for 4 and up, 'Neutral' for 3, 'Negative' below; NULL stays NULL."""
    r = _col(rating)
    return (F.when(r >= 4, "Positive").when(r == 3, "Neutral").when(r < 3, "Negative"))


def rating_label(rating: Column | str) -> Column:
    """2, 1, 0 as in rating_sentiment; NULL stays NULL."""
    r = _col(rating)
    return F.when(r >= 4, POSITIVE).when(r == 3, NEUTRAL).when(r < 3, NEGATIVE).cast("int")


def training_label(rating: Column | str) -> Column:
    """2, 1, 0 as in rating_label, but a NULL rating is class 0."""
    return F.coalesce(rating_label(rating), F.lit(NEGATIVE)).cast("int")


def label_name(label: Column | str) -> Column:
    """'Positive' for 2, 'Neutral' for 1, 'Negative' for anything else."""
    x = _col(label)
    return F.when(x == POSITIVE, "Positive").when(x == NEUTRAL, "Neutral").otherwise("Negative")


def offer_sellers(other_sellers: Column | str, current_id: Column | str) -> Column:
    """The current seller id followed by the id of every other seller."""
    others = F.coalesce(_col(other_sellers), F.array().cast("array<map<string,string>>"))
    return F.concat(F.array(_col(current_id)), F.transform(others, lambda m: m["id"]))
