from types import SimpleNamespace

import pytest

from venuelens.session import checkpoint_root


def test_clusters_need_a_shared_checkpoint_folder():
    for master in ("yarn", "local-cluster[2,1,1024]", "k8s://host"):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        session = SimpleNamespace(sparkContext=context, conf={})
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(session)


def test_finished_checkpoints_are_cleaned(spark):
    assert spark.sparkContext.getConf().get("spark.cleaner.referenceTracking.cleanCheckpoints") == "true"
