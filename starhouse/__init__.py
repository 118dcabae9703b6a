"""A Spark warehouse for the education, health and revenue records of local government areas."""

from starhouse.session import build_session
from starhouse.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
