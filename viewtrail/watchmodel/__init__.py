"""A per-user naive Bayes model that predicts which newer videos a user will watch.

The catalogue is split by posting time into training and test sets. For each user, the model
compares the frequency of a video's feature values among watched videos and among unwatched
training videos. The *margin* is the resulting log odds of watching, including the prior.
"""
