"""The retail models as pure DataFrame functions: staging, intermediate, dimensions and facts."""
