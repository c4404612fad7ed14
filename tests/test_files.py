"""Test raw file ingestion and CSV output. All malformed lines here are synthetic."""

import gzip

import pytest

from earshot.operators.catalog import parse_catalog
from earshot.sources import files
from tests.support import assert_rows

PLAY_LINES = [
    "u1,1,s1,d",
    "u1,1,s1,d",
    "u2,2,,d",
    "u3,,s3,",
    ",1,s1,d",
    "u6,1",
    "u7,1,s1,d,surplus",
    '" u8 ",007,"local:a, thé\\",""',
    "",
    "   ",
    ",,,",
    "user_id,play_ts,song_id,play_date",
]
VALID_PLAYS = [
    ("u1", "1", "s1", "d"),
    ("u1", "1", "s1", "d"),
    ("u3", None, "s3", None),
    ("u7", "1", "s1", "d"),
    (" u8 ", "007", "local:a, thé\\", None),
    ("user_id", "play_ts", "song_id", "play_date"),
]
EDGE_CASE_VALUES = [
    "",
    None,
    " a ",
    'q"q',
    "a,b",
    "line\r\nbreak",
    "\\",
    "#",
    "007",
    "null",
    "🎵",
]


@pytest.fixture
def landed(tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    (folder / "one.csv").write_text("\n".join(PLAY_LINES[:5]), "utf-8")
    (folder / "two.csv.gz").write_bytes(
        gzip.compress("\r\n".join(PLAY_LINES[5:]).encode())
    )
    return folder


def test_read_plays_accepts_file_directory_or_glob(spark, landed):
    def read_valid_plays(path):
        return files.read_plays(spark, str(path)).dropna(subset=["user_id", "song_id"])

    assert_rows(read_valid_plays(landed), VALID_PLAYS)
    assert_rows(read_valid_plays(landed / "one.csv"), VALID_PLAYS[:3])
    assert_rows(read_valid_plays(landed / "t*"), VALID_PLAYS[3:])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_option_preserves_quoted_newlines(spark, tmp_path, line_end):
    lines = [*PLAY_LINES, 'u9,"1\n",s1,d']
    (tmp_path / "plays.csv").write_bytes(line_end.join(lines).encode())
    plays_df = files.read_plays(spark, str(tmp_path), multiline=True)
    valid_df = plays_df.dropna(subset=["user_id", "song_id"])
    assert_rows(valid_df, [*VALID_PLAYS, ("u9", "1\n", "s1", "d")])


def test_invalid_play_lines_are_quarantined_unless_blank(spark, landed, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    assert_rows(
        files.ingest_play_files(spark, str(landed), quarantine_path), VALID_PLAYS
    )
    assert_rows(
        spark.read.parquet(quarantine_path),
        [
            ("one.csv", "u2,2,,d", "missing_song_id"),
            ("one.csv", ",1,s1,d", "missing_user_id"),
            ("two.csv.gz", "u6,1", "missing_song_id"),
            ("two.csv.gz", ",,,", "missing_user_id"),
        ],
    )


def test_parsed_clicks_include_source_file_name(spark, tmp_path):
    file_name = "clicks 1+1%.csv"
    (tmp_path / file_name).write_text(
        '010,u,junk\n,,\n\n,,20230301\n \n"a,b"\n,,,surplus\n'
    )
    assert_rows(
        files.parse_click_lines(files.read_lines(spark, f"{tmp_path}/*.csv")),
        [
            (file_name, "010", "u", "junk"),
            (file_name, None, None, "20230301"),
            (file_name, " ", None, None),
            (file_name, "a,b", None, None),
        ],
    )


def test_catalog_lines_split_at_every_comma(spark, tmp_path):
    lines = ["s,a,,", "s,,a", "s", ",a", ",,", "", 't,a,a,"b, c"']
    (tmp_path / "catalog.txt").write_text("\n".join(lines))
    assert_rows(
        parse_catalog(files.read_song_metadata(spark, str(tmp_path))),
        [("s", ["a"]), ("s", ["", "a"]), ("s", []), ("t", ["a", "a", '"b', ' c"'])],
    )
