"""Title search with wildcards.

In a search term, ``%`` matches any sequence of characters, ``_`` any single character, ``[abc]`` or ``[a-c]`` one
character in a set and ``[^abc]`` one character not in it. Everything else, including the backslash, is literal.
Matching is case-insensitive. A null term, or one with an unclosed or empty bracket, matches nothing.

Spark's LIKE doesn't support character sets, so terms are rewritten as regular expressions. The rewrite is itself a SQL
expression: Catalyst constant-folds it for a literal term, and it also works on a column of saved terms or on the
argument of a SQL function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, expr, lower, regexp_replace, split

_SET = r"\[\^?+[^\]]++\]"
_WELL_FORMED_TERM = rf"\A(?:[^\[]++|{_SET})*+\z"

# The rewrites below first escape all punctuation and then convert the escaped wildcards to regex syntax.
# In the intermediate form, these match one (possibly escaped) character and a set whose brackets have been unescaped.
_CHARACTER = r"(?:\\.|[^\\\[\]^])"
_RESTORED_SET = rf"\[\^?+{_CHARACTER}++\]"


def _outside_sets_regex(wildcard: str) -> str:
    """Build a regex that matches up to the next escaped ``wildcard`` outside a set and captures the preceding text."""
    return rf"\G((?:{_RESTORED_SET}|\\[^{wildcard}]|[^\\\[])*+)\\{wildcard}"


_RANGE = rf"({_CHARACTER})\\-({_CHARACTER})(?={_CHARACTER}*+\])"

_REWRITES = (
    (r"\p{Punct}", r"\\$0"),
    (r"\\\[(?:\\(\^))?+(.+?)\\\]", r"[$1$2]"),
    (_outside_sets_regex("_"), r"$1."),
    # The earliest match of each segment is always sufficient, so use atomic groups to prevent backtracking.
    (_outside_sets_regex("%"), r"$1)(?>.*?"),
    # Rewrite a range as the intersection of its two bounds, so that [z-a] is an empty set rather than a syntax error.
    (rf"\G((?:(?!{_RANGE})(?:\\.|.))*+){_RANGE}", r"$1[$4-\\x{10FFFF}&&[\\x00-$5]]"),
)


def term_regex_sql(lowercase_term: str) -> str:
    """Return SQL that converts a lower-case term, itself a SQL expression, to a regex for lower-case titles."""
    regex_sql = lowercase_term
    for pattern, replacement in _REWRITES:
        regex_sql = f"regexp_replace({regex_sql}, r'(?s){pattern}', r'{replacement}')"
    return rf"IF({lowercase_term} RLIKE r'{_WELL_FORMED_TERM}', concat(r'(?s)\A(?>.*?', {regex_sql}, ')'), NULL)"


def title_contains_sql(term: str) -> str:
    """Return a SQL predicate that checks whether ``item_title`` contains a term.

    Sigma has a different lower-case form at the end of a word, and a term may end mid-word, so both forms are
    treated as equal.
    """
    title, term = (f"replace(lower({text}), 'ς', 'σ')" for text in ("item_title", term))
    return f"{title} RLIKE {term_regex_sql(term)}"


def title_contains(term_col: str) -> Column:
    """Return whether ``item_title`` contains the search term in the column named ``term_col``."""
    return expr(title_contains_sql(term_col))


def escape_wildcards(text: Column | str) -> Column:
    """Wrap each wildcard character in brackets, producing a term that matches the text literally."""
    return regexp_replace(text, r"[\[%_]", "[$0]")


def extract_literal_parts(term: Column | str) -> Column:
    """Return the lower-cased literal substrings between a term's wildcards. A matching title contains all of them."""
    return array_remove(split(lower(term), f"{_SET}|[%_]"), "")


def is_plain(term: Column) -> Column:
    """Return whether a term is a plain substring search, with no wildcards except leading or trailing ``%``."""
    return term.rlike(r"\A%*[^%_\[]*%*\z")
