"""Where the sample tables lie."""

import os


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale, such as ``sf0.01``, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
