"""Loyalty-card analytics and personalized offers on Apache Spark."""

import sys

from pyspark import cloudpickle

from tillscope.analytics import Analytics
from tillscope.ingest.warehouse import Warehouse
from tillscope.operators.offers import CheckCampaign, CrossSellCampaign, VisitCampaign
from tillscope.session import build_session
from tillscope.sources.dataset import Dataset

__all__ = [
    "Analytics",
    "CheckCampaign",
    "CrossSellCampaign",
    "Dataset",
    "VisitCampaign",
    "Warehouse",
    "build_session",
]

# Pickle the NumPy helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
