import os

import pytest

from cohortlens.session import local_session

TABLES = [
    "clinical_visits", "scan_catalog", "mri_sessions", "image_files", "image_arrays",
    "model_scores", "training_history",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cpus=4, shuffle_partitions=8,
                      checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(s.conf.get("spark.checkpoint.dir"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
