"""Each tree level aggregates only the smaller sibling node and derives exact counts for the other."""

import numpy as np
import pytest
from fundgauge.schemas import BAR_KEY
from fundgauge.store.files import Folder
from tests.test_large_forest import planted


def test_temporary_folder_is_removed_on_error(spark):
    with pytest.raises(InterruptedError), Folder.temporary(spark) as folder:
        folder.publish_json("counts", {})
        raise InterruptedError
    assert not folder.exists()
