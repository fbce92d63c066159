"""Blood usage models, fitted on the cluster with MLlib.

Only the model parameters, which are bounded in size, are collected to the driver.
"""
