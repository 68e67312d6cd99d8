import sys

import pytest
from pyspark import cloudpickle

pytest.register_assert_rewrite("tests.comparison")

# The stand-ins for outside services run inside tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
