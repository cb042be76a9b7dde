"""A/A and A/B analysis.

An experiment *unit* is a user within an arm, so a user seen in two arms is two units. Events are
aggregated to units once; every test then aggregates those units without collecting an arm on one
node. Test statistics are control minus treatment, while effects are treatment minus control.
"""
