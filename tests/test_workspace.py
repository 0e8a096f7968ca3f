from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from tollmark.workspace import materialize, shared_folder, working_data


def session_without_checkpoint_folder(master):
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_materialize_preserves_dotted_column_names(spark):
    assert materialize(spark.range(1).toDF("a.b")).columns == ["a.b"]


def test_working_data_cleans_up_only_tables_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), working_data():
        inner_df = materialize(spark.range(3))
        raise ZeroDivisionError
    assert outer_df.count() == 3
    assert not any(Path(urlparse(path).path).exists() for path in inner_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_checkpoint_folder(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = session_without_checkpoint_folder("local[4]")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
