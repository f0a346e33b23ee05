from pathlib import Path
from unittest.mock import Mock

import pytest

from thresher.sources.storage import StoredPath, get_checkpoint_dir


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_dir_is_read_from_spark_conf():
    session = mock_session("yarn", "hdfs:///work")
    assert get_checkpoint_dir(session) == "hdfs:///work"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///work")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_checkpoint_dir(mock_session("local[8]", None))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session("yarn", None))


def test_write_text_overwrites_file_when_rename_fails(spark, tmp_path, monkeypatch):
    path = StoredPath(spark, str(tmp_path / "log.csv"))
    path.write_text("old")
    fs = path._plain_files()
    mock_fs = Mock(create=fs.create, open=fs.open, getUri=fs.getUri, getConf=fs.getConf)
    mock_fs.rename.return_value = False
    monkeypatch.setattr(path, "_plain_files", lambda: mock_fs)
    path.write_text("né")
    assert path.read_text() == "né" and [
        entry.name for entry in tmp_path.iterdir()
    ] == ["log.csv"]
