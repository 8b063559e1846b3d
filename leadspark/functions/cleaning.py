"""Column expressions for cleaning landed values.

All are built from native Spark functions so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email domains whose mailboxes ignore dots and "+tag" suffixes in the local part.
GMAIL_DOMAINS = ("gmail.com", "googlemail.com")

# Free mail domains: a shared domain says nothing about the employer.
FREE_MAIL_DOMAINS = ("gmail.com", "googlemail.com")

# Click and mail tracking parameters removed from landing URLs.
TRACKING_PARAMS = (
    "fbclid", "gclid", "gbraid", "wbraid", "msclkid", "ttclid", "mc_cid", "mc_eid", "_hsenc", "_hsmi",
)

# Words that mark a UTM value as free text typed by a person rather than a tag.
UTM_SENTENCE_WORDS = ("this", "is", "my", "the", "and")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all(c: Column | str) -> Column:
    """Trim every kind of leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when empty."""
    s = strip_all(c)
    return F.when(s != "", s)


def lower_trim(c: Column | str) -> Column:
    """Lower-cased trimmed text, NULL when blank."""
    return F.lower(blank_to_null(c))


def email_norm(c: Column | str) -> Column:
    """Email trimmed and lower-cased; NULL when blank."""
    return lower_trim(c)


def email_canon(norm: Column | str) -> Column:
    """Canonical mailbox: for Gmail addresses drop "+tag" and dots and use gmail.com."""
    e = col_(norm)
    local = F.substring_index(e, "@", 1)
    domain = F.substring_index(e, "@", -1)
    gmail_local = F.regexp_replace(F.substring_index(local, "+", 1), r"\.", "")
    return F.when(
        e.contains("@") & domain.isin(*GMAIL_DOMAINS), F.concat(gmail_local, F.lit("@gmail.com"))
    ).otherwise(e)


def email_domain(norm: Column | str) -> Column:
    e = col_(norm)
    return F.when(e.contains("@"), F.nullif(F.substring_index(e, "@", -1), F.lit("")))


def digits(c: Column | str) -> Column:
    """Only the digits of a phone number; NULL when there are none."""
    d = F.regexp_replace(col_(c), r"[^0-9]", "")
    return F.when(d != "", d)


def phone_last10(c: Column | str) -> Column:
    """Last ten digits of a phone number, NULL with fewer than ten."""
    d = F.regexp_replace(col_(c), r"[^0-9]", "")
    return F.when(F.length(d) >= 10, F.substring(d, -10, 10))


def name_norm(first: Column | str, last: Column | str) -> Column:
    """Lower-cased full name keeping a-z, 0-9 and single spaces; NULL when empty."""
    full = F.lower(F.concat(F.coalesce(col_(first), F.lit("")), F.lit(" "), F.coalesce(col_(last), F.lit(""))))
    kept = F.regexp_replace(F.regexp_replace(full, r"[^a-z0-9 ]", ""), r" +", " ")
    return blank_to_null(kept)


def clean_utm(c: Column | str) -> Column:
    """A UTM value that looks like a tag, else NULL.

    NULL when blank, all digits, starting with '+', over 50 characters, containing
    '?', over three space-separated tokens, or containing a sentence word.
    """
    v = strip_all(c)
    words = "|".join(UTM_SENTENCE_WORDS)
    junk = (
        (v == "")
        | v.rlike(r"^[0-9]+$")
        | v.startswith("+")
        | (F.length(v) > 50)
        | v.contains("?")
        | (F.size(F.split(v, r"\s+")) > 3)
        | v.rlike(rf"(?i)\b({words})\b")
    )
    return F.when(~junk, v)


def url_param(url: Column | str, name: str) -> Column:
    """Raw value of one query parameter (name case-insensitive, '+' read as a space, no percent-decoding)."""
    value = F.regexp_extract(col_(url), rf"(?i)[?&]{name}=([^&#]*)", 1)
    return blank_to_null(F.regexp_replace(value, r"\+", " "))


def strip_tracking(url: Column | str) -> Column:
    """Remove tracking parameters from a URL and repair the separators left behind."""
    names = "|".join(TRACKING_PARAMS)
    u = F.regexp_replace(col_(url), rf"(?i)([?&])(?:{names})(?:=[^&#]*)?(?=[&#]|$)", "$1")
    u = F.regexp_replace(u, r"\?&+", "?")
    u = F.regexp_replace(u, r"&{2,}", "&")
    u = F.regexp_replace(u, r"[?&]+(#|$)", "$1")
    return u


def first_present(*cols: Column) -> Column:
    """First non-blank value of several candidates."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def json_owner_id(c: Column | str) -> Column:
    """An owner given as an id string or as an object carrying an id."""
    v = strip_all(c)
    return F.when(v.startswith("{"), F.get_json_object(v, "$.id")).otherwise(F.when(v != "", v))


def try_number(c: Column | str) -> Column:
    """A number from JSON number or numeric text; other text is NULL."""
    return strip_all(col_(c)).try_cast("double")


def try_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """An exact decimal from JSON number or numeric text; other text is NULL."""
    return strip_all(col_(c)).try_cast(f"decimal({precision},{scale})")


def to_bool_flag(c: Column | str) -> Column:
    """Flags given as 1/0/true/false, as numbers or text (case-insensitive); else NULL."""
    v = F.lower(strip_all(c))
    return F.when(v.isin("1", "true"), F.lit(True)).when(v.isin("0", "false"), F.lit(False))
