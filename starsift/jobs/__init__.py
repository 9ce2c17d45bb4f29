"""Multi-step jobs that take DataFrames, write output tables to a store and return the main one."""
