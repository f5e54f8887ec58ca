"""Behavioural segmentation: k-means, predefined centroids, silhouette scores and density-based clustering."""
