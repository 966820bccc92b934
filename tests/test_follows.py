import pytest

from shoplens.operators.html_lists import html_list_extract

ORACLE_QUERIES = ["follow_list_entries", "unfollow_candidates", "follow_list_summary", "keep_list_misses"]


def test_entry_edge_cases(spark):
    # Made-up page for the test: a nav anchor first, an entry without a button,
    # a name that is a prefix of the next one, and an entry at the very start of a page.
    page = ('<nav><a class="nav-link" title="explore" href="/explore/">x</a></nav>'
            '<li><a class="acct-link notranslate" title="ann" href="/ann/">ann</a><div>Ann</div></li>'
            '<li><a class="notranslate acct-link" title="anna" href="/anna/">anna</a>'
            '<button class="fb"> Following </button></li>'
            '<li><a class="acct-linkish" title="skip">s</a><button>Follow</button></li>')
    first = '<a class="acct-link" title="Zoë">Zoë</a><button>Requested</button>'
    df = spark.createDataFrame([(1, page), (2, first)], "owner_id bigint, html string")
    rows = sorted(tuple(r) for r in html_list_extract(df).collect())
    assert rows == [(1, 1, "ann", None), (1, 2, "anna", "Following"), (2, 1, "Zoë", "Requested")]


def test_attribute_names_must_match_whole(spark):
    # Made-up anchors: data-title and data-class must not be read as title or class.
    page = ('<a data-class="acct-link" class="other" title="nope">x</a>'
            '<a data-title="wrong" class="acct-link" title="right">r</a><button>Following</button>')
    df = spark.createDataFrame([(1, page)], "owner_id bigint, html string")
    assert [tuple(r) for r in html_list_extract(df).collect()] == [(1, 1, "right", "Following")]
