"""Monthly sales estimates and a directory of active shops, from scraped listing snapshots."""

from shopcensus.plans.census import Census
from shopcensus.settings import Settings
from shopcensus.sources.inputs import Inputs

__all__ = ["Census", "Inputs", "Settings"]
