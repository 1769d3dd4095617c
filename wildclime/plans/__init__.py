"""Job logic as functions of DataFrames and stores, independent of the input location."""
