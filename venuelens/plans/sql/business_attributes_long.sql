-- One row per non-null business attribute with enclosing quotes removed.
WITH pairs AS (
  SELECT trim(business_id, ' ') AS business_id, unnest([
    {'attribute': 'AcceptsInsurance', 'value': attributes.AcceptsInsurance},
    {'attribute': 'AgesAllowed', 'value': attributes.AgesAllowed},
    {'attribute': 'Alcohol', 'value': attributes.Alcohol},
    {'attribute': 'Ambience', 'value': attributes.Ambience},
    {'attribute': 'BYOB', 'value': attributes.BYOB},
    {'attribute': 'BYOBCorkage', 'value': attributes.BYOBCorkage},
    {'attribute': 'BestNights', 'value': attributes.BestNights},
    {'attribute': 'BikeParking', 'value': attributes.BikeParking},
    {'attribute': 'BusinessAcceptsBitcoin', 'value': attributes.BusinessAcceptsBitcoin},
    {'attribute': 'BusinessAcceptsCreditCards', 'value': attributes.BusinessAcceptsCreditCards},
    {'attribute': 'BusinessParking', 'value': attributes.BusinessParking},
    {'attribute': 'ByAppointmentOnly', 'value': attributes.ByAppointmentOnly},
    {'attribute': 'Caters', 'value': attributes.Caters},
    {'attribute': 'CoatCheck', 'value': attributes.CoatCheck},
    {'attribute': 'Corkage', 'value': attributes.Corkage},
    {'attribute': 'DietaryRestrictions', 'value': attributes.DietaryRestrictions},
    {'attribute': 'DogsAllowed', 'value': attributes.DogsAllowed},
    {'attribute': 'DriveThru', 'value': attributes.DriveThru},
    {'attribute': 'GoodForDancing', 'value': attributes.GoodForDancing},
    {'attribute': 'GoodForKids', 'value': attributes.GoodForKids},
    {'attribute': 'GoodForMeal', 'value': attributes.GoodForMeal},
    {'attribute': 'HairSpecializesIn', 'value': attributes.HairSpecializesIn},
    {'attribute': 'HappyHour', 'value': attributes.HappyHour},
    {'attribute': 'HasTV', 'value': attributes.HasTV},
    {'attribute': 'Music', 'value': attributes.Music},
    {'attribute': 'NoiseLevel', 'value': attributes.NoiseLevel},
    {'attribute': 'Open24Hours', 'value': attributes.Open24Hours},
    {'attribute': 'OutdoorSeating', 'value': attributes.OutdoorSeating},
    {'attribute': 'RestaurantsAttire', 'value': attributes.RestaurantsAttire},
    {'attribute': 'RestaurantsCounterService', 'value': attributes.RestaurantsCounterService},
    {'attribute': 'RestaurantsDelivery', 'value': attributes.RestaurantsDelivery},
    {'attribute': 'RestaurantsGoodForGroups', 'value': attributes.RestaurantsGoodForGroups},
    {'attribute': 'RestaurantsPriceRange2', 'value': attributes.RestaurantsPriceRange2},
    {'attribute': 'RestaurantsReservations', 'value': attributes.RestaurantsReservations},
    {'attribute': 'RestaurantsTableService', 'value': attributes.RestaurantsTableService},
    {'attribute': 'RestaurantsTakeOut', 'value': attributes.RestaurantsTakeOut},
    {'attribute': 'Smoking', 'value': attributes.Smoking},
    {'attribute': 'WheelchairAccessible', 'value': attributes.WheelchairAccessible},
    {'attribute': 'WiFi', 'value': attributes.WiFi}
  ]) AS p
  FROM businesses WHERE business_id IS NOT NULL
)
SELECT business_id, p.attribute AS attribute,
       regexp_replace(p.value, '(?s)^u?''(.*)''$', '\1') AS value
FROM pairs WHERE p.value IS NOT NULL
