import random

import pytest

from loanshelf.plans import extracting, reporting
from loanshelf.reports.sql_api import register_functions
from loanshelf.sources.store import open_database
from tests import rows
from tests.brute_force import title_contains
from tests.rows import to_multiset, collect_column

TITLES = [
    "A Map of Rivers",
    "Harbour",
    "Years of Salt",
    "50% [Off]",
    "a\\b",
    "It's\nlate",
    "CAFÉ 📗",
    "x-y^z]",
    "ΚΟΣΜΟΣ",
]
SEARCH_CASES = {
    "OF": [0, 2, 3],
    "h_rb": [1],
    "[ms]a[pl]": [0, 2],
    "[q-t]alt": [2],
    "[t-q]alt": [],
    "[^a-z ]0": [3],
    "a%s": [0, 2],
    "[%]": [3],
    "[[]off]": [3],
    "[_]": [],
    "x[a-]y[z^]": [7],
    "\\": [4],
    "t's_l": [5],
    "é _": [6],
    "cafe": [],
    ".*": [],
    "[off": [],
    "[]": [],
    "[^]": [],
    "ΚΟΣ": [8],
    "μοσ": [8],
    "": list(range(9)),
    None: [],
}


@pytest.fixture(scope="module")
def shelf(tmp_path_factory):
    items = [rows.item(key, item_title=title) for key, title in enumerate(TITLES)]
    return rows.write_tables(tmp_path_factory.mktemp("shelf"), catalog_items=items)


@pytest.mark.parametrize("term", SEARCH_CASES)
def test_search_returns_same_titles_from_python_and_sql(spark, shelf, term):
    assert (
        collect_column(reporting.search_catalog(spark, shelf, term), "item_id")
        == SEARCH_CASES[term]
    )
    register_functions(open_database(spark, shelf), "search_catalog")
    assert (
        collect_column(spark.sql("SELECT * FROM search_catalog(?)", [term]), "item_id")
        == SEARCH_CASES[term]
    )


def test_escaped_search_pattern_matches_only_requested_title(spark, folder):
    titles = ["Canals [2 discs]", "Canals 2", "5% a_b", "50 acb"]
    data_dir = folder(
        item_requests=[
            rows.acquisition_request(seq, title) for seq, title in enumerate(titles)
        ]
    )
    for title, pattern in zip(
        titles, collect_column(extracting.search_patterns(spark, data_dir), "pattern")
    ):
        assert [
            candidate for candidate in titles if title_contains(candidate, pattern)
        ] == [title]


def expected_first_pages(
    terms: list[dict], items: list[dict], page_size: int
) -> list[dict]:
    page_rows = []
    for term in terms:
        matches = [
            item for item in items if title_contains(item["item_title"], term["term"])
        ]
        matches.sort(key=lambda item: (-item["year_of_publication"], item["item_id"]))
        for match_no, item in enumerate(matches[:page_size], start=1):
            item_fields = {
                name: item[name]
                for name in ("item_id", "item_title", "year_of_publication")
            }
            page_rows.append(
                {
                    "term_id": term["term_id"],
                    "match_no": match_no,
                    **item_fields,
                    "total_matches": len(matches),
                }
            )
    return page_rows


def test_batch_search_matches_brute_force(spark, awkward, awkward_dir):
    expected = expected_first_pages(
        awkward["search_terms"], awkward["catalog_items"], page_size=20
    )
    assert to_multiset(
        reporting.search_catalog_batch(spark, awkward_dir)
    ) == to_multiset(expected)


def test_batch_search_matches_brute_force_on_random_special_characters(spark, folder):
    rng = random.Random(5)

    def random_text(tokens, max_tokens):
        return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))

    characters = "aabbcQE%_[]^-\\&$.( \n📗É"
    items = [rows.item(key, item_title=random_text(characters, 9)) for key in range(80)]
    char_classes = [f"[{random_text('abc--^\\%_[&📗', 5)}]" for _ in range(300)]
    terms = [
        {
            "term_id": key,
            "term": random_text([*characters, *rng.sample(char_classes, 12)], 4),
        }
        for key in range(1_500)
    ]
    result = reporting.search_catalog_batch(
        spark, folder(catalog_items=items, search_terms=terms), page_size=3
    )
    assert to_multiset(result) == to_multiset(
        expected_first_pages(terms, items, page_size=3)
    )


def test_long_terms_and_titles_match_without_truncation_or_backtracking(spark, folder):
    items = [
        rows.item(1, item_title="a" * 5_000 + "b"),
        rows.item(2, item_title="a" * 5_000),
    ]
    terms = [
        {"term_id": 1, "term": "a%" * 200 + "b"},
        {"term_id": 2, "term": "a" * 4_000 + "[b-c]"},
    ]
    result = reporting.search_catalog_batch(
        spark, folder(catalog_items=items, search_terms=terms)
    )
    assert rows.tuples(result, "term_id", "item_id") == [(1, 1), (2, 1)]
