"""DataFrame -> DataFrame operators composed by the jobs in ``drillscope.plans``."""
