"""CSV loads with a quarantine, the staging table and the protective writer."""

from __future__ import annotations

import os
import pathlib
import tempfile

import pytest
from pyspark.sql.types import StructType

from compare import assert_rows_equal, rows_of
from vantage.schemas import HOUSING_SALES, MOVIES
from vantage.sources.csv_files import read_csv_typed
from vantage.sources.csv_inferred import load_csv_inferred
from vantage.sources.staging import StagingTable
from vantage.sources.tables import read_table

HEADER = ",".join(HOUSING_SALES.fieldNames())


def _csv(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_sale_register_quarantine(spark):
    # Made-up sale lines for the test, with one defect per bad line.
    good = '1,"01 0 1.00","SINGLE FAMILY","1 ELM ST, X",2015-01-02,100,"20150102-1",1,"DOE, J","1 ELM ST, X, TN",0.5,"CITY",1,2,3,1990,3,2,1'
    lines = [
        HEADER,
        good,
        '2,"01 0 1.00","SINGLE FAMILY",,2015-01-03,200,"20150103-1",0,,,,"CITY",,,,,,,',
        '3,"01 0 2.00","SINGLE FAMILY","  2 OAK, X ",not-a-date,300,"20150104-1",0,,,,"CITY",,,,,,,',
        '4,"01 0 3.00","SINGLE FAMILY","3 ""Q"" ST, X",2015-01-05,400,"20150105-1",maybe,,,,"CITY",,,,,,,',
        ',"01 0 4.00","SINGLE FAMILY","4 ST, X",2015-01-06,500,"20150106-1",1,,,,"CITY",,,,,,,',
        '5,"01 0 5.00","too few fields"',
        '6,"01 0 6.00","SINGLE FAMILY","",2015-01-07,600,"20150107-1",1,,,,"CITY",,,,,,,',
        '6,"01 0 6.00","SINGLE FAMILY","6 ST, X",2015-01-08,600,"20150108-1",1,,,,"CITY",,,,,,,',
    ]
    result = read_csv_typed(
        spark,
        _csv(lines),
        HOUSING_SALES,
        required=["UniqueID"],
        flag_columns=["SoldAsVacant"],
        unique=["UniqueID"],
    )
    rows = {r.UniqueID: r for r in result.rows.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].SoldAsVacant is True and rows[1].PropertyAddress == "1 ELM ST, X"
    assert rows[1].OwnerName == "DOE, J"
    assert rows[2].PropertyAddress is None and rows[2].SoldAsVacant is False
    quarantine = result.quarantine.collect()
    assert sorted(r.line for r in quarantine) == sorted(lines[3:])
    reasons = sorted(r.reason for r in quarantine)
    assert len(reasons) == 6
    assert sum("malformed" in r for r in reasons) == 2
    assert any("flag" in r for r in reasons)
    assert any("missing UniqueID" in r for r in reasons)
    assert sum("more than once" in r for r in reasons) == 2


def test_the_check_for_repeated_keys_does_not_shuffle_the_rows(spark):
    # Made-up lines for the test.
    feed, folder = _csv(["id,name", "1,a", "2,b", "2,c", "3,d"]), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = StructType.fromDDL("id bigint, name string")
    result = read_csv_typed(spark, feed, schema, unique=["id"], parsed_path=f"{folder}/parsed")
    assert sorted(r.id for r in result.rows.collect()) == [1, 3]
    assert sorted(r.line for r in result.quarantine.collect()) == ["2,b", "2,c"]
    for rows in (result.rows, result.quarantine):
        assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()


def test_days_without_place_or_date_are_quarantined_with_their_line(spark):
    # Made-up feed lines for the test.
    schema = "location string, date date, new_cases bigint"
    lines = ["location,date,new_cases", "Here,2021-01-01,5", ",2021-01-02,6", '"There, too",,7', "Here,2021-01-03,"]
    feed = _csv(lines)
    with open(os.path.join(feed, "part-1.csv"), "w", encoding="utf-8") as f:
        f.write(f"{lines[0]}\n\nElsewhere,2021-01-01,x\n")
    result = read_csv_typed(spark, feed, StructType.fromDDL(schema), required=["location", "date"])
    assert sorted((r.location, r.date.day, r.new_cases) for r in result.rows.collect()) == [("Here", 1, 5), ("Here", 3, None)]
    assert {r.line: r.reason.split(":")[0] for r in result.quarantine.collect()} == {
        lines[2]: "missing location",
        lines[3]: "missing date",
        "Elsewhere,2021-01-01,x": "malformed",
    }


def test_film_text_survives_quotes_spaces_and_empty_strings(spark):
    header = ",".join(MOVIES.fieldNames())
    # Made-up film lines for the test.
    lines = [
        header,
        '" A ""B"", C ",R,Drama,1990,"June 1, 1990 (X)",7.5,100.0,D,W,S,X,1.0E8,2.5,"Co, Inc.",90.0',
        '"",,Drama,,,,,,,,,,,,',
    ]
    result = read_csv_typed(spark, _csv(lines), MOVIES)
    out = sorted(rows_of(result.rows), key=lambda r: r[0])
    assert out[0][0] == "" and out[0][1] is None and out[0][3] is None
    assert out[1][0] == ' A "B", C ' and out[1][11] == 1.0e8 and out[1][13] == "Co, Inc."
    assert result.quarantine.count() == 0


def test_staging_table_is_recreated_on_each_run(spark, tiny_root):
    from vantage.plans import epidemic

    deaths = read_table(spark, tiny_root, "covid_deaths")
    vaccinations = read_table(spark, tiny_root, "covid_vaccinations")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = rows_of(epidemic.vaccination_progress_staged(spark, deaths, vaccinations, folder))
    twice = rows_of(epidemic.vaccination_progress_staged(spark, deaths, vaccinations, folder))
    assert_rows_equal(once, twice)
    assert spark.table("PercentPopulationVaccinated").count() == len(once)
    table = StagingTable(spark, "scratch_table", HOUSING_SALES, folder)
    table.create()
    with pytest.raises(ValueError):
        table.insert_select(deaths)


def test_current_state_table_upserts_and_reruns_change_nothing(spark, odd_root):
    from vantage.plans import epidemic
    from vantage.sources.state_table import CurrentStateTable

    deaths = read_table(spark, odd_root, "covid_deaths")
    early = deaths.filter("reported_at < timestamp_ntz'2021-06-01 00:00:00'")
    late = deaths.filter("reported_at >= timestamp_ntz'2021-06-01 00:00:00'")
    table = CurrentStateTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), ["location", "date"], "reported_at")
    table.upsert(early)
    table.upsert(late)
    again = table.upsert(late)
    assert_rows_equal(rows_of(again), rows_of(epidemic.daily_latest(deaths)))
    assert_rows_equal(rows_of(table.upsert(again)), rows_of(again))


def test_writer_refuses_paths_inside_or_around_its_input(spark, tiny_root):
    from vantage.sources.sinks import write_table

    df = read_table(spark, tiny_root, "movies")
    for target in (
        f"{tiny_root}/movies.parquet",
        f"file:{tiny_root}/movies.parquet/inner",
        tiny_root,
    ):
        with pytest.raises(ValueError):
            write_table(df, target)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert write_table(df.limit(3), f"{folder}/copy") == f"{folder}/copy"
    assert spark.read.parquet(f"{folder}/copy").count() == 3


def test_views_and_positional_renames(spark, tiny_root):
    from vantage.sources.tables import create_view, drop_view_if_exists, named_subquery, scan_table

    deaths = read_table(spark, tiny_root, "covid_deaths").select("location", "date")
    renamed = named_subquery(deaths, ["Location", "Day"])
    assert renamed.columns == ["Location", "Day"]
    create_view(renamed, "daily_places")
    assert scan_table(spark, "daily_places").count() == deaths.count()
    assert drop_view_if_exists(spark, "daily_places") is True
    assert drop_view_if_exists(spark, "daily_places") is False


def _profile_of(spark, *files):
    """The column profile and the typed rows of small CSV files made up for the test."""
    folder = pathlib.Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "csv").mkdir()
    for i, text in enumerate(files):
        (folder / "csv" / f"{i}.csv").write_text(text, encoding="utf-8")
    profile = load_csv_inferred(spark, str(folder / "csv"), str(folder / "table"))
    return {r.column_name: (r.position, r.data_type, r.missing_fraction) for r in profile.collect()}, spark.read.parquet(str(folder / "table"))


def test_one_late_row_decides_a_column_type(spark):
    many = "id,n\n" + "".join(f"{i},{i}\n" for i in range(5000))
    assert _profile_of(spark, many)[0]["n"] == (2, "bigint", 0.0)
    assert _profile_of(spark, many, "id,n\n1,1e3\n")[0]["n"][1] == "double"
    assert _profile_of(spark, many, "id,n\n1,9223372036854775808\n")[0]["n"][1] == "double"
    profile, table = _profile_of(spark, many, "id,n\n1,12 \n")
    assert profile["n"][1] == "string" and table.filter("n = '12 '").count() == 1 and table.count() == 5001


def test_missing_tokens_and_exact_text(spark):
    text = 'a.b,quoted,empty,number\n1,"say ""hi"", NA",NA,-.5\n"NULL","null",,1.\nna,  x ,"",NaN\n-nan,é,N/A,3\n'
    profile, table = _profile_of(spark, text)
    assert profile == {
        "a.b": (1, "string", 0.5), "quoted": (2, "string", 0.25), "empty": (3, "double", 1.0), "number": (4, "double", 0.25)
    }
    assert sorted(map(tuple, table.collect()), key=str) == sorted(
        [("1", 'say "hi", NA', None, -0.5), (None, None, None, 1.0), ("na", "  x ", None, None), (None, "é", None, 3.0)], key=str
    )
    assert _profile_of(spark, "a,b\n7,x\nNA,x\n")[0]["a"] == (1, "bigint", 0.5)
    assert _profile_of(spark, "a,b\n")[0] == {"a": (1, "double", None), "b": (2, "double", None)}
