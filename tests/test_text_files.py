import pytest

from keelson.plans.survey import column_report, import_waves
from keelson.sources.text_files import read_csv, read_file


def test_each_file_has_its_own_encoding(spark, tmp_path):
    folder = tmp_path / "wave export.csv"
    folder.mkdir()
    (folder / "a.csv").write_bytes("번호,이름\n1,가나다\n2,\n3,\"똠, 방\"\n".encode("cp949"))
    (folder / "b.csv").write_bytes("\ufeff번호,이름\n4,똠방\n5, \n".encode())
    found = read_csv(spark, str(folder))
    assert found.columns == ["번호", "이름"]
    assert sorted(map(tuple, found.collect())) == [("1", "가나다"), ("2", None), ("3", "똠, 방"), ("4", "똠방"), ("5", None)]


def test_other_encodings_are_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id\n\xff\xfe\n")
    with pytest.raises(Exception, match="neither UTF-8 nor cp949"):
        read_csv(spark, f"{tmp_path}/a.csv").collect()


def test_import_types_answers_and_stops_at_text(spark, tmp_path):
    good, bad = tmp_path / "w5.csv", tmp_path / "w6.csv"
    good.write_text("pid,w5_a\n1,-9\n1,-9\n2, \n3,\n")
    bad.write_text("pid,w6_a\n1,often\n")
    waves = import_waves(spark, {"w5": str(good)}, f"{tmp_path}/out")
    assert sorted(map(tuple, waves["w5"].collect()), key=repr) == [(1, -9), (1, -9), (2, None), (3, None)]
    assert sorted(map(tuple, column_report(waves).collect())) == [("w5", "pid", 1, 4, 0, 3, 1, 3), ("w5", "w5_a", 2, 4, 2, 1, -9, -9)]
    with pytest.raises(Exception, match="often"):
        import_waves(spark, {"w6": str(bad)}, f"{tmp_path}/out")


def test_unknown_suffixes_are_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="only parquet and csv"):
        read_file(spark, f"{tmp_path}/wave.sav")
