"""Column functions for text: cleaning, tag names and tolerant JSON access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(col: Column) -> Column:
    """Null to ''; every run of Unicode white space to one space; trimmed.

    HTML tags and entities are kept as they are.
    """
    return F.trim(F.regexp_replace(F.coalesce(col, F.lit("")), r"(?U)\s+", " "))


def normalize_tag(col: Column) -> Column:
    """Lower-case, trim, then replace every space and '-' with '_'."""
    return F.translate(F.regexp_replace(F.lower(col), r"(?U)^\s+|\s+$", ""), " -", "__")


# A JSON text takes double quotes only.
STRICT = {"allowSingleQuotes": "false"}


def json_raw(col: Column, fields: list[str], typed: set[str] = frozenset()) -> Column:
    """Parse a JSON object into a struct of the raw text of each named field.

    The ``typed`` fields keep their JSON type instead (as variants), for
    ``text_or_empty`` and ``as_long`` to tell texts and integers from other values.
    A field that holds an object or list keeps its compact JSON text, a
    scalar its text; a missing field is null.  Mistyped fields never null
    the whole record, so later steps can test and parse each one alone.
    """
    schema = "struct<" + ",".join(f"`{f}`:{'variant' if f in typed else 'string'}" for f in fields) + ">"
    return F.from_json(col, schema, STRICT)


def compact_object(col: Column) -> Column:
    """Compact JSON text of ``col`` if it is a whole JSON object, else null."""
    wrapped = F.from_json(F.concat(F.lit('{"o":'), col, F.lit("}")), "struct<o:string>", STRICT)["o"]
    return F.when(wrapped.startswith("{"), wrapped)


def json_list(raw: Column) -> Column:
    """The raw text of a JSON list; null for anything else (a lone object would be read as a list of one)."""
    return F.when(raw.startswith("["), raw)


def joined_list(raw: Column, sep: str = ";") -> Column:
    """A JSON list of strings joined by ``sep`` without empty members; '' otherwise."""
    arr = F.from_json(json_list(raw), "array<string>")
    return F.coalesce(F.array_join(F.filter(arr, lambda x: x.isNotNull() & (x != "")), sep), F.lit(""))


def joined_descriptions(raw: Column, sep: str = ";") -> Column:
    """The ``description`` of each element of a JSON list joined by ``sep``; '' for a non-list."""
    arr = F.from_json(json_list(raw), "array<struct<description:string>>")
    return F.coalesce(F.array_join(F.transform(arr, lambda x: x["description"]), sep), F.lit(""))


def as_long(value: Column, quoted: bool = False) -> Column:
    """A JSON value (variant) if it is an integer (``quoted``: or a text that holds one); 0 if it is missing or anything else."""
    kind = F.schema_of_variant(value)
    whole = kind == "BIGINT"
    if quoted:
        whole = whole | ((kind == "STRING") & value.cast("string").rlike(r"^\s*[+-]?\d+\s*$"))
    return F.coalesce(F.when(whole, value.try_cast("bigint")), F.lit(0).cast("bigint"))


def is_true(value: Column) -> Column:
    """Whether a JSON value (variant) is ``true`` itself, not a text or number that reads like it."""
    return F.coalesce((F.schema_of_variant(value) == "BOOLEAN") & value.try_cast("boolean"), F.lit(False))


def text_or_empty(value: Column) -> Column:
    """A JSON value (variant) if it is a text; '' if it is missing or of another type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")).otherwise(F.lit(""))


def contains_ci(text: Column, needle: Column) -> Column:
    """Literal, case-insensitive substring test (no pattern characters)."""
    return F.instr(F.lower(text), F.lower(needle)) > 0


def _as_json_list(raw: Column) -> Column:
    """A Python list literal rewritten as JSON text (True/False/None to JSON words); JSON passes through."""
    fixed = F.regexp_replace(raw, r"\bTrue\b", "true")
    fixed = F.regexp_replace(fixed, r"\bFalse\b", "false")
    return F.regexp_replace(fixed, r"\bNone\b", "null")


def media_urls(screenshots: Column, movies: Column, max_shots: int = 9, max_movies: int = 2) -> Column:
    """Struct ``screenshots, movies`` of display URLs from stored media fields.

    Each field is either a list literal (of screenshot objects with
    ``path_thumbnail``/``path_full``, or movie objects with ``webm``/``mp4``
    maps) or a ';'-joined string of URLs.  Screenshots take the thumbnail,
    else the full path; movies the 480p webm, else the 480p mp4; empty URLs
    of the first ``max_shots`` and ``max_movies`` entries are dropped.
    """
    opts = {"allowSingleQuotes": "true"}
    shot_list = F.from_json(_as_json_list(screenshots),
                            "array<struct<path_thumbnail:string,path_full:string>>", opts)
    movie_list = F.from_json(_as_json_list(movies), "array<struct<webm:map<string,string>,mp4:map<string,string>>>",
                             opts)

    def urls(listed: Column, raw: Column, pick, limit: int) -> Column:
        # The first ``limit`` entries are taken before empty URLs are dropped.
        from_list = F.transform(F.slice(listed, 1, limit), pick)
        from_text = F.slice(F.split(F.coalesce(raw, F.lit("")), ";"), 1, limit)
        chosen = F.when(F.trim(F.coalesce(raw, F.lit(""))).startswith("["), from_list).otherwise(from_text)
        return F.filter(chosen, lambda u: u.isNotNull() & (F.trim(u) != ""))

    def movie_url(m: Column) -> Column:
        webm = m["webm"]["480"]
        return F.when(webm.isNotNull() & (webm != ""), webm).otherwise(m["mp4"]["480"])

    shots = urls(shot_list, screenshots, lambda x: F.coalesce(x["path_thumbnail"], x["path_full"]), max_shots)
    films = urls(movie_list, movies, movie_url, max_movies)
    return F.struct(shots.alias("screenshots"), films.alias("movies"))
