import pytest
from gapcube.errors import IntegrityError
from gapcube.operators.projects import report_unknown_codes
from gapcube.session import create_small_df

COUNTS = "fill_id bigint, properties string, gender bigint, sitelink string, country bigint, year_of_birth int"
ROWS = [
    (1, "0", 701, "a", None, None),
    (1, "0,27", 701, "a", 1950, None),
    (1, "0,569", 702, "a", None, 1950),
    (2, "569", 701, None, None, 1950),
    (2, "27", 701, None, 1950, None),
    (2, "0", 701, "new", None, None),
]


@pytest.fixture(scope="module")
def projects(spark):
    return create_small_df(spark, [(1950, "a")], "project_id bigint, code string")


def test_strict_mode_raises_only_on_unknown_project_code(make_tables, projects):
    tables = make_tables(human_sitelink=[(1, 1, "a"), (2, 1, "a ")])
    sitelinks_df = tables.read("human_sitelink")
    human_df = tables.read("human")
    assert report_unknown_codes(
        sitelinks_df.filter("fill_id = 1"), human_df, projects, strict=True
    ).isEmpty()
    with pytest.raises(IntegrityError):
        report_unknown_codes(sitelinks_df, human_df, projects, strict=True)
