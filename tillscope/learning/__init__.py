"""Models trained on sales data: forecasting, clustering, nearest neighbours and recommendations."""
