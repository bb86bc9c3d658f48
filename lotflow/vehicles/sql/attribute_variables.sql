-- The columns of the decoded table, each with the decoder variable that fills it.
SELECT * FROM (VALUES
    ('model_year', 'Model Year'),
    ('make', 'Make'),
    ('model', 'Model'),
    ('trim_level', 'Trim'),
    ('series', 'Series'),
    ('body_class', 'Body Class'),
    ('drive_type', 'Drive Type'),
    ('cylinders', 'Engine Number of Cylinders'),
    ('displacement', 'Displacement (L)'),
    ('fuel_type', 'Fuel Type - Primary'),
    ('engine_configuration', 'Engine Configuration'),
    ('base_price', 'Base Price ($)'),
    ('transmission', 'Transmission Style')
) AS names (attribute, variable)
