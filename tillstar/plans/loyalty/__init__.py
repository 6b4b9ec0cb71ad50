"""Reports, named metrics and predictions about sales and the loyalty programme."""
